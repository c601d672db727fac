SELECT file_path, if(epoch(fetched_at) < epoch(TIMESTAMP '2023-01-01'), 1, 2) AS run_number,
    count(line_id) - count(reason) AS n_loaded, count(reason) AS n_rejected
FROM archive_files LEFT JOIN checked_lines USING (file_path)
WHERE ends_with(file_path, 'csv')
GROUP BY ALL
