SELECT country, satellite, acq_timestamp, latitude, longitude, version, confidence, frp, brightness, type,
    count(*) OVER (PARTITION BY country, satellite, acq_timestamp, latitude, longitude) AS n_copies
FROM valid_detections
QUALIFY row_number() OVER (
    PARTITION BY country, satellite, acq_timestamp, latitude, longitude
    ORDER BY version DESC NULLS LAST, confidence DESC, frp DESC NULLS LAST, brightness DESC NULLS LAST, type DESC
) = 1
