WITH counts AS (
    SELECT floor(latitude)::INT AS cell_y, floor(longitude)::INT AS cell_x, acq_year, count(*) AS n
    FROM fires
    WHERE on_globe
    GROUP BY ALL
),
cells AS (
    SELECT cell_y, cell_x, count(*)::INT AS active_years, sum(n)::BIGINT AS n_fires,
        unnest((SELECT generate_series(min(acq_year), max(acq_year)) FROM counts)) AS acq_year
    FROM counts
    GROUP BY cell_y, cell_x
    HAVING count(*) >= 3
),
series AS (SELECT cells.*, coalesce(n, 0) AS n FROM cells LEFT JOIN counts USING (cell_y, cell_x, acq_year))
SELECT cell_y, cell_x, a.active_years, a.n_fires, sum(sign(b.n - a.n))::INT AS trend_score,
    median((b.n - a.n) / (b.acq_year - a.acq_year)) AS median_slope
FROM series a JOIN series b USING (cell_y, cell_x)
WHERE a.acq_year < b.acq_year
GROUP BY ALL
