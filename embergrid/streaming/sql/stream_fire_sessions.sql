WITH located AS (
    SELECT floor(4 * latitude)::INT AS cell_y, floor(4 * longitude)::INT AS cell_x, acq_timestamp, frp
    FROM valid_messages
    WHERE type = 0 AND on_globe
),
marked AS (
    SELECT *, acq_timestamp - lag(acq_timestamp) OVER (PARTITION BY cell_y, cell_x ORDER BY acq_timestamp) AS gap
    FROM located
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 48 HOUR) OVER (PARTITION BY cell_y, cell_x ORDER BY acq_timestamp) AS run
    FROM marked
)
SELECT cell_y, cell_x, min(acq_timestamp) AS first_acq, max(acq_timestamp) AS last_acq, count(*) AS n_fires,
    max(frp) AS peak_frp
FROM numbered
GROUP BY cell_y, cell_x, run
