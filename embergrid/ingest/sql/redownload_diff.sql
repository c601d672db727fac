WITH pairs AS (
    SELECT r.file_path, o.file_path AS original_path, r.file_id AS repeat_id, o.file_id AS original_id,
        r.header_line IS NOT DISTINCT FROM o.header_line AS same_header
    FROM archive_files o JOIN archive_files r
        ON ends_with(o.file_path, '.csv') AND starts_with(r.file_path, o.file_path)
        AND regexp_full_match(r.file_path[length(o.file_path) + 1:], '\.[0-9]+')
),
texts AS (
    SELECT file_path, original_path, same_header,
        count(*) FILTER (file_id = original_id) AS a, count(*) FILTER (file_id = repeat_id) AS b
    FROM pairs LEFT JOIN archive_lines ON file_id IN (original_id, repeat_id)
    GROUP BY file_path, original_path, same_header, line_text
)
SELECT file_path, original_path, sum(least(a, b))::BIGINT AS n_same, sum(greatest(b - a, 0))::BIGINT AS n_added,
    sum(greatest(a - b, 0))::BIGINT AS n_removed, bool_and(same_header AND a = b) AS identical
FROM texts
GROUP BY ALL
