SELECT year, month, count(*) - count(message_id) AS n_before, count(message_id) AS n_appended, count(*) AS n_after,
    count(DISTINCT country) AS n_countries
FROM (FROM valid_detections UNION ALL FROM valid_deliveries)
GROUP BY ALL
