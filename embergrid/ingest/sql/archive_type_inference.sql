WITH header_columns AS (
    SELECT file_path, generate_subscripts(string_split(header_line, ','), 1)::INT AS position,
        unnest(string_split(header_line, ',')) AS column_name
    FROM archive_files
    WHERE ends_with(file_path, 'csv')
),
field_values AS (
    SELECT file_path, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS text
    FROM split_lines
    WHERE len(fields) = len(header) AND line_text != header_line
)
SELECT file_path, position, column_name,
    CASE
        WHEN bool_and(regexp_full_match(text, '-?[0-9]+')) FILTER (text != '') THEN 'integer'
        WHEN bool_and(regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')) FILTER (text != '') THEN 'double'
        WHEN bool_and(
            regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001'
            AND try_cast(text AS DATE) IS NOT NULL
        ) FILTER (text != '') THEN 'date'
        ELSE 'string'
    END AS inferred_type,
    count(*) FILTER (text != '') AS n_values,
    count(*) FILTER (text = '') AS n_empty
FROM header_columns LEFT JOIN field_values USING (file_path, position)
GROUP BY file_path, position, column_name
