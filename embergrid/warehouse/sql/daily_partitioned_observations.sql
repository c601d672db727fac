SELECT year, month, day(acq_date)::INT AS day, count(*) AS n_rows, count(DISTINCT country) AS n_countries,
    min(acq_timestamp) AS first_acq, max(acq_timestamp) AS last_acq
FROM valid_detections
GROUP BY ALL
