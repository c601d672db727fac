WITH lagged AS (
    SELECT *, date_trunc('week', received_at)::DATE AS week_start,
        date_diff('second', acq_timestamp, date_trunc('second', received_at)) AS lag_s
    FROM valid_messages
)
SELECT country, week_start, count(*) AS n_messages, count(*) FILTER (lag_s > 86400) AS n_late,
    median(lag_s) AS median_lag_s, max(lag_s) AS max_lag_s,
    max(max(acq_timestamp)) OVER (PARTITION BY country ORDER BY week_start) AS newest_acq
FROM lagged
GROUP BY country, week_start
