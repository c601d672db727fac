SELECT cells_per_degree, floor(cells_per_degree * latitude)::INT AS cell_y,
    floor(cells_per_degree * longitude)::INT AS cell_x, acq_year, type, count(*) AS n_detections,
    sum(frp) AS total_frp, max(brightness) AS max_kelvin
FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM valid_detections WHERE on_globe)
GROUP BY ALL
