WITH calendar AS (SELECT DISTINCT country, acq_year, unnest(range(1, 13))::INT AS month FROM fires),
counts AS (
    SELECT country, acq_year, month, count(type) AS n_fires
    FROM calendar LEFT JOIN fires USING (country, acq_year, month)
    GROUP BY ALL
)
SELECT c.country, c.acq_year, c.month, c.n_fires, avg(o.n_fires) AS baseline_mean,
    if(min(o.n_fires) < max(o.n_fires), (c.n_fires - avg(o.n_fires)) / stddev_samp(o.n_fires), NULL) AS z_score
FROM counts c LEFT JOIN counts o ON o.country = c.country AND o.month = c.month AND o.acq_year != c.acq_year
GROUP BY c.country, c.acq_year, c.month, c.n_fires
