SELECT acq_year, observation_type_description, count(*) AS n_detections,
    count(*) / sum(count(*)) OVER (PARTITION BY acq_year) AS share,
    sum(area_km2) AS total_area_km2, avg(brightness) AS avg_kelvin, max(brightness) AS max_kelvin,
    sum(area_km2) / nullif(max(land_area_km2), 0) AS extent_ratio
FROM facts
WHERE country = 'United States' AND acq_year BETWEEN 2020 AND 2023
GROUP BY acq_year, observation_type_description
