WITH pixels AS (
    SELECT country, make_date(year, month, 1) AS month_start,
        last(type ORDER BY received_at, message_id) AS final_type,
        last(type ORDER BY received_at, message_id) FILTER (received_at < TIMESTAMP '2024-09-01') AS reported_type
    FROM valid_deliveries
    GROUP BY country, satellite, acq_timestamp, latitude, longitude, year, month
)
SELECT country, month_start,
    count(*) FILTER (reported_type = 0) AS n_reported,
    count(*) FILTER (final_type = 0) AS n_final,
    count(*) FILTER (final_type = 0 AND reported_type IS NULL) AS n_arrived,
    count(*) FILTER (final_type = 0 AND reported_type != 0) AS n_gained,
    count(*) FILTER (final_type != 0 AND reported_type = 0) AS n_lost
FROM pixels
GROUP BY ALL
