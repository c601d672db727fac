SELECT floor(16 * latitude)::INT AS cell_y, floor(16 * longitude)::INT AS cell_x, acq_year,
    count(DISTINCT month)::INT AS active_months, count(DISTINCT acq_date)::INT AS active_days,
    count(*) AS n_detections, count(*) FILTER (type = 0) AS n_vegetation,
    count(*) FILTER (daynight = 'N') / count(*) AS night_share, n_vegetation > n_detections / 2 AS suspect
FROM valid_detections
WHERE on_globe
GROUP BY cell_y, cell_x, acq_year
HAVING active_months >= 6
