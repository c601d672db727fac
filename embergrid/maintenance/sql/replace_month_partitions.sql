SELECT year, month, country, count(*) AS n_rows, sum(frp) AS total_frp, message_id IS NOT NULL AS replaced
FROM (FROM valid_detections ANTI JOIN valid_deliveries USING (year, month) UNION ALL BY NAME FROM valid_deliveries)
GROUP BY ALL
