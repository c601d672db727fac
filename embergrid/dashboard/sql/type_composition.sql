SELECT country, acq_year, observation_type_description, count(*) AS n_detections,
    count(*) / sum(count(*)) OVER (PARTITION BY country, acq_year) AS share
FROM facts
GROUP BY country, acq_year, observation_type_description
