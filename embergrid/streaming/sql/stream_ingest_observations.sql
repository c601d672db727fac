SELECT message_id, latitude, longitude, brightness, scan, track, acq_timestamp, satellite, instrument, confidence,
    version, bright_t31, frp, daynight, type, country, year, month
FROM valid_messages
