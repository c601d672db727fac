SELECT country, acq_year, observation_type_description, count(*) AS n_detections, sum(area_km2) AS total_area_km2,
    avg(brightness) AS avg_kelvin, max(brightness) AS max_kelvin
FROM facts
WHERE acq_year IN (2022, 2023)
GROUP BY ALL
