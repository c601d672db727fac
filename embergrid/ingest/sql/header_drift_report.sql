WITH headers AS (
    SELECT *, coalesce(string_split(header_line, ','), []) AS written,
        list_filter(written, lambda name, i: list_position(written, name) = i) AS names,
        ['latitude', 'longitude', 'brightness', 'scan', 'track', 'acq_date', 'acq_time', 'satellite', 'instrument',
            'confidence', 'version', 'bright_t31', 'frp', 'daynight', 'type'] AS expected
    FROM archive_files
)
SELECT file_path,
    coalesce(array_to_string([name FOR name IN expected IF NOT list_contains(names, name)], ','), '')
        AS missing_columns,
    coalesce(array_to_string([name FOR name IN names IF NOT list_contains(expected, name)], ','), '') AS extra_columns,
    [name FOR name IN names IF list_contains(expected, name)]
        != [name FOR name IN expected IF list_contains(names, name)] AS reordered,
    (SELECT count(*) FROM archive_lines l WHERE l.file_id = headers.file_id) AS n_lines
FROM headers
WHERE ends_with(file_path, 'csv') AND written != expected
