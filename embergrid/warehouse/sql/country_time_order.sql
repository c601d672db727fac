SELECT country,
    row_number() OVER (PARTITION BY country ORDER BY acq_timestamp, latitude NULLS LAST, longitude NULLS LAST)
        AS position,
    acq_timestamp, latitude, longitude
FROM valid_detections
