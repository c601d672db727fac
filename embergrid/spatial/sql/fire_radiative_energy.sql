WITH pixels AS (
    SELECT acq_timestamp, latitude, longitude, max(frp) AS frp FROM fires WHERE on_globe AND frp > 0 GROUP BY ALL
),
snapshots AS (
    SELECT floor(4 * latitude)::INT AS cell_y, floor(4 * longitude)::INT AS cell_x, acq_timestamp, sum(frp) AS power
    FROM pixels
    GROUP BY ALL
),
intervals AS (
    SELECT *, date_diff('second', acq_timestamp, lead(acq_timestamp) OVER cell) AS duration,
        (power + lead(power) OVER cell) / 2 AS mean_power
    FROM snapshots
    WINDOW cell AS (PARTITION BY cell_y, cell_x ORDER BY acq_timestamp)
)
SELECT cell_y, cell_x, year(acq_timestamp) AS acq_year, count(*) AS n_intervals, sum(duration) / 3600 AS burning_hours,
    sum(mean_power * duration) AS energy_mj
FROM intervals
WHERE duration <= 12 * 3600
GROUP BY ALL
