WITH listings AS (
    SELECT DISTINCT country, acq_year, satellite, acq_timestamp, latitude, longitude FROM valid_detections
)
SELECT a.country AS country_a, b.country AS country_b, acq_year, count(*) AS n_shared
FROM listings a JOIN listings b USING (acq_year, satellite, acq_timestamp, latitude, longitude)
WHERE a.country < b.country
GROUP BY ALL
