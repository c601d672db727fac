SELECT country, acq_year, observation_type_description, count(*) AS n_detections, sum(area_km2) AS total_area_km2,
    avg(brightness) AS avg_kelvin, sum(area_km2) / nullif(max(land_area_km2), 0) AS extent_ratio
FROM message_facts
GROUP BY ALL
