SELECT country, acq_year,
    (row_number() OVER (
        PARTITION BY country, acq_year ORDER BY frp DESC, acq_timestamp, latitude NULLS LAST, longitude NULLS LAST, type
    ))::INT AS rank,
    acq_timestamp, latitude, longitude, type, frp
FROM (SELECT DISTINCT country, acq_year, acq_timestamp, latitude, longitude, type, frp FROM valid_detections)
WHERE frp IS NOT NULL
QUALIFY rank <= 10
