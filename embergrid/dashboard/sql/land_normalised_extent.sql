SELECT country, acq_year, observation_type_description, sum(area_km2) AS total_area_km2,
    max(land_area_km2) AS land_area_km2, sum(area_km2) / nullif(max(land_area_km2), 0) AS extent_ratio
FROM facts
GROUP BY ALL
