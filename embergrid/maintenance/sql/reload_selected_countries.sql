WITH batch AS (FROM valid_messages SEMI JOIN selected_countries USING (country))
SELECT year, month, country, count(*) AS n_rows, sum(frp) AS total_frp, message_id IS NOT NULL AS reloaded
FROM (FROM valid_detections ANTI JOIN batch USING (year, month, country) UNION ALL BY NAME FROM batch)
GROUP BY ALL
