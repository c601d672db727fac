WITH listings AS (
    SELECT satellite, acq_timestamp, latitude, longitude, country, count(*) AS n_rows,
        count(*) OVER (PARTITION BY satellite, acq_timestamp, latitude, longitude) AS n_countries
    FROM valid_detections
    WHERE on_globe AND satellite IS NOT NULL
    GROUP BY satellite, acq_timestamp, latitude, longitude, country
),
claims AS (
    SELECT d.*,
        min(
            sin(radians(u.latitude - d.latitude) / 2) ^ 2
            + cos(radians(d.latitude)) * cos(radians(u.latitude)) * sin(radians(u.longitude - d.longitude) / 2) ^ 2
        ) AS haversine
    FROM listings d LEFT JOIN listings u ON u.country = d.country AND u.n_countries = 1
    WHERE d.n_countries > 1
    GROUP BY ALL
),
measured AS (
    SELECT *, 2 * 6371 * asin(sqrt(if(haversine > 1, 1, haversine))) AS km,
        min(km) OVER sighting AS least_km, sum(n_rows) OVER sighting AS all_rows
    FROM claims
    WINDOW sighting AS (PARTITION BY satellite, acq_timestamp, latitude, longitude)
)
SELECT satellite, acq_timestamp, latitude, longitude, n_countries::INT AS n_countries, country AS owner,
    km AS nearest_km, (all_rows - n_rows)::BIGINT AS n_removed
FROM measured
WHERE least_km IS NULL OR km <= least_km + 1e-6
QUALIFY country = min(country) OVER (PARTITION BY satellite, acq_timestamp, latitude, longitude)
