WITH counts AS (SELECT country, acq_year, observation_type_description AS label, count(*) AS n FROM facts GROUP BY ALL)
SELECT country, acq_year, list(label ORDER BY n DESC, label)[1] AS dominant_type, max(n) AS n_detections,
    max(n) / sum(n) AS share, list(label ORDER BY n DESC, label)[2] AS runner_up_type
FROM counts
GROUP BY country, acq_year
