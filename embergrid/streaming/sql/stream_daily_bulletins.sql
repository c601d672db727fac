SELECT country, acq_date, count(*) FILTER (on_time) AS n_on_time, count(*) FILTER (NOT on_time) AS n_late,
    sum(frp) FILTER (on_time) AS total_frp, max(brightness) FILTER (on_time) AS max_kelvin
FROM (SELECT *, received_at < acq_date + INTERVAL 2 DAY AS on_time FROM valid_messages)
GROUP BY ALL
