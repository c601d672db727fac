SELECT country, acq_year, observation_type_description, count(*) AS n_detections,
    count(DISTINCT acq_date) AS active_days, sum(area_km2) AS total_area_km2, avg(brightness) AS avg_kelvin,
    max(brightness) AS max_kelvin
FROM facts
GROUP BY CUBE (country, acq_year, observation_type_description)
HAVING count(*) > 0
