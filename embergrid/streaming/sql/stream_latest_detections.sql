SELECT message_id, country, satellite, acq_timestamp, latitude, longitude, received_at,
    brightness, frp, confidence, type
FROM valid_messages
QUALIFY row_number() OVER (
    PARTITION BY country, satellite, acq_timestamp, latitude, longitude ORDER BY received_at DESC, message_id DESC
) = 1
