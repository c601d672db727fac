SELECT acq_timestamp, acq_year, country_name AS country, coalesce(type, 0)::BIGINT AS observation_type,
    observation_type_description, brightness AS brightness_kelvin, scan * track AS area_km2
FROM raw_detections
WHERE is_timed
