WITH counts AS (
    SELECT country, acq_year, min_confidence, count(*) FILTER (confidence BETWEEN min_confidence AND 100) AS n_fires,
        n_fires / count(*) AS kept_share
    FROM (SELECT *, unnest([0, 30, 50, 80]) AS min_confidence FROM fires)
    GROUP BY country, acq_year, min_confidence
)
SELECT *, (rank() OVER (PARTITION BY acq_year, min_confidence ORDER BY n_fires DESC))::INT AS rank
FROM counts
