WITH sources AS (
    SELECT (floor(64 * latitude) + 0.5) / 64 AS source_y, (floor(64 * longitude) + 0.5) / 64 AS source_x
    FROM valid_detections
    WHERE on_globe AND type IN (1, 2, 3)
    GROUP BY ALL
    HAVING count(DISTINCT acq_date) >= 3
),
distances AS (
    SELECT latitude, longitude,
        2 * 6371 * asin(sqrt(least(1, sin(radians(source_y - latitude) / 2) ** 2
            + cos(radians(latitude)) * cos(radians(source_y)) * sin(radians(source_x - longitude) / 2) ** 2))) AS km
    FROM (SELECT DISTINCT latitude, longitude FROM fires WHERE on_globe)
    JOIN sources ON source_y BETWEEN latitude - 0.1 AND latitude + 0.1
),
close_by AS (
    SELECT latitude, longitude, count(*) AS n_sources, min(km) AS nearest_km FROM distances WHERE km <= 5 GROUP BY ALL
)
SELECT country, acq_timestamp, latitude, longitude, n_sources, nearest_km
FROM fires JOIN close_by USING (latitude, longitude)
