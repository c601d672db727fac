WITH dates AS (
    SELECT DISTINCT floor(16 * latitude)::INT AS cell_y, floor(16 * longitude)::INT AS cell_x, acq_date
    FROM fires
    WHERE on_globe
),
pauses AS (SELECT *, acq_date - lag(acq_date) OVER (PARTITION BY cell_y, cell_x ORDER BY acq_date) AS pause FROM dates)
SELECT cell_y, cell_x, (count(*) FILTER (pause > 90))::INT AS n_returns,
    (min(pause) FILTER (pause > 90))::INT AS min_days, avg(pause) FILTER (pause > 90) AS mean_days,
    min(acq_date) AS first_date, max(acq_date) AS last_date
FROM pauses
GROUP BY cell_y, cell_x
HAVING n_returns > 0
