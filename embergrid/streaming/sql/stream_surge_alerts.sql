WITH memberships AS (
    SELECT floor(latitude)::INT AS cell_y, floor(longitude)::INT AS cell_x, frp,
        time_bucket(INTERVAL 6 HOUR, acq_timestamp) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM valid_messages
    WHERE type = 0 AND on_globe
),
windows AS (
    SELECT cell_y, cell_x, window_start, count(*) AS n_fires, sum(frp) AS total_frp FROM memberships GROUP BY ALL
)
SELECT w.*
FROM windows w LEFT JOIN windows p
    ON p.cell_y = w.cell_y AND p.cell_x = w.cell_x AND p.window_start = w.window_start - INTERVAL 24 HOUR
WHERE w.n_fires >= 5 AND w.n_fires >= 3 * coalesce(p.n_fires, 0)
