WITH sightings AS (SELECT DISTINCT satellite, acq_timestamp, latitude, longitude FROM fires WHERE on_globe),
pairs AS (
    SELECT t.acq_timestamp, t.latitude, t.longitude,
        abs(date_diff('minute', t.acq_timestamp, a.acq_timestamp))::INT AS minutes,
        2 * 6371 * asin(sqrt(least(1, coalesce(sin(radians(a.latitude - t.latitude) / 2) ** 2
            + cos(radians(t.latitude)) * cos(radians(a.latitude)) * sin(radians(a.longitude - t.longitude) / 2) ** 2,
        1)))) AS km
    FROM (FROM sightings WHERE satellite = 'Terra') t LEFT JOIN (FROM sightings WHERE satellite = 'Aqua') a
        ON a.acq_timestamp BETWEEN t.acq_timestamp - INTERVAL 4 HOUR AND t.acq_timestamp + INTERVAL 4 HOUR
)
SELECT acq_timestamp, latitude, longitude, count(*) FILTER (km <= 2) AS n_matches,
    min(km) FILTER (km <= 2) AS nearest_km, min(minutes) FILTER (km <= 2) AS least_minutes
FROM pairs
GROUP BY ALL
