WITH listed AS (
    SELECT *, split_part(file_path, '/', 1)[9:] AS country, ends_with(file_path, 'csv') AS taken
    FROM archive_files LEFT JOIN archive_lines USING (file_id)
)
SELECT country,
    count(DISTINCT file_id) FILTER (taken) AS csv_files,
    count(DISTINCT file_id) FILTER (NOT taken) AS skipped_files,
    count(line_id) FILTER (taken) AS csv_lines,
    count(line_id) FILTER (NOT taken) AS skipped_lines,
    coalesce(sum(strlen(line_text) + 1) FILTER (taken), 0)::BIGINT AS csv_bytes
FROM listed
GROUP BY country
