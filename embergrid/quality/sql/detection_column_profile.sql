WITH numbers AS (
    SELECT year(acq_date) AS acq_year, COLUMNS(* EXCLUDE (acq_date, satellite, instrument, daynight, country))::DOUBLE
    FROM detections
)
SELECT acq_year, column_name, count(*) AS n_rows, count(*) - count(v) AS n_null, count(DISTINCT v) AS n_distinct,
    min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value, stddev_samp(v) AS stddev_value
FROM numbers UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (acq_year))))
GROUP BY ALL
