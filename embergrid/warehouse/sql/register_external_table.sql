SELECT year, month, country, count(*) AS n_rows, min(acq_timestamp) AS first_acq, max(acq_timestamp) AS last_acq
FROM valid_detections
GROUP BY ALL
