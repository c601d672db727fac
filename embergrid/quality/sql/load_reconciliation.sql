WITH matched AS (
    SELECT *, if(is_valid, (SELECT count(*) FROM population_lookup WHERE location = country_name), 0) AS n_matches
    FROM raw_detections
)
SELECT country, acq_year, count(*) AS n_raw, count(*) FILTER (NOT is_valid) AS n_invalid,
    count(*) FILTER (is_valid AND n_matches = 0) AS n_unmatched,
    sum(greatest(n_matches - 1, 0))::BIGINT AS n_multiplied, sum(n_matches)::BIGINT AS n_fact
FROM matched
GROUP BY ALL
