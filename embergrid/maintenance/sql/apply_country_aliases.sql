WITH renamed AS (
    SELECT *,
        CASE country
            WHEN 'South_Kelvaresh' THEN 'South Kelvaresh' WHEN 'Tessaquon' THEN 'Téssaquon'
            WHEN 'Nyssorath' THEN 'NYSSORATH' ELSE country_name
        END AS new_name
    FROM (SELECT * FROM valid_detections UNION ALL SELECT * FROM valid_messages)
),
final AS (
    SELECT new_name AS country, acq_year, count(message_id) AS n_delivered, count(*) AS n_after,
        sum(scan * track) AS total_area_km2
    FROM renamed JOIN population_lookup ON location = new_name
    GROUP BY ALL
)
SELECT country, acq_year, coalesce(n, 0) AS n_before, n_after - n_before - n_delivered AS n_recovered, n_delivered,
    n_after, total_area_km2
FROM final LEFT JOIN (SELECT country, acq_year, count(*) AS n FROM facts GROUP BY ALL) USING (country, acq_year)
