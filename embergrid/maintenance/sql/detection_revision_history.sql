WITH openings AS (
    SELECT *
    FROM valid_messages
    QUALIFY (brightness, frp, confidence, type) IS DISTINCT FROM lag((brightness, frp, confidence, type)) OVER (
        PARTITION BY country, satellite, acq_timestamp, latitude, longitude ORDER BY received_at, message_id
    )
)
SELECT message_id, country, satellite, acq_timestamp, latitude, longitude, (row_number() OVER pixel)::INT AS revision,
    brightness, frp, confidence, type, received_at AS valid_from, lead(received_at) OVER pixel AS valid_to
FROM openings
WINDOW pixel AS (PARTITION BY country, satellite, acq_timestamp, latitude, longitude ORDER BY received_at, message_id)
