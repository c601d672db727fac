WITH counts AS (SELECT country, acq_year, observation_type_description, count(*) AS n FROM facts GROUP BY ALL)
SELECT c.country, c.acq_year, c.observation_type_description, c.n AS n_detections, p.n AS n_previous,
    c.n - p.n AS change, (c.n - p.n) / p.n AS growth
FROM counts c LEFT JOIN counts p
    ON p.country = c.country AND p.acq_year = c.acq_year - 1
    AND p.observation_type_description = c.observation_type_description
