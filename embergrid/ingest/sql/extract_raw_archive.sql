SELECT file_path, year, country, count(line_id) AS n_lines
FROM wanted_files JOIN archive_files USING (file_path) LEFT JOIN archive_lines USING (file_id)
GROUP BY ALL
