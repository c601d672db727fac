WITH located AS (
    SELECT message_id, satellite, floor(16 * latitude)::INT AS cell_y, floor(16 * longitude)::INT AS cell_x,
        acq_timestamp
    FROM valid_messages
    WHERE type = 0 AND on_globe
)
SELECT t.message_id, cell_y, cell_x, t.acq_timestamp, count(*) AS n_confirmations, min(a.acq_timestamp) AS confirmed_at
FROM located t JOIN located a USING (cell_y, cell_x)
WHERE t.satellite = 'Terra' AND a.satellite = 'Aqua'
    AND a.acq_timestamp BETWEEN t.acq_timestamp AND t.acq_timestamp + INTERVAL 360 MINUTE
GROUP BY ALL
