WITH lost AS (
    SELECT country_name AS country, count(*) AS n_lost
    FROM valid_detections ANTI JOIN population_lookup ON location = country_name
    GROUP BY ALL
),
candidates AS (
    SELECT country, location, trim(lower(replace(split_part(country, '(', 1), '_', ' ')), ' ') AS a,
        trim(lower(replace(split_part(location, '(', 1), '_', ' ')), ' ') AS b,
        -- DuckDB counts edits in bytes, so each distinct character is first given a single byte.
        array_to_string(list_sort(list_distinct(string_split(a || b, ''))), '') AS letters,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes,
        levenshtein(translate(a, letters, bytes), translate(b, letters, bytes))::INT AS distance
    FROM lost, population_lookup
)
SELECT lost.country, n_lost, first(location ORDER BY distance, location) AS suggested_location,
    min(distance) AS distance
FROM lost LEFT JOIN candidates c ON c.country = lost.country AND distance <= 2
GROUP BY ALL
