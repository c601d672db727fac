SELECT field['latitude']::DOUBLE AS latitude, field['longitude']::DOUBLE AS longitude,
    field['brightness']::DOUBLE AS brightness, field['scan']::DOUBLE AS scan, field['track']::DOUBLE AS track,
    acq_date::TIMESTAMP + to_minutes(acq_time // 100 * 60 + acq_time % 100) AS acq_timestamp,
    field['satellite'] AS satellite, field['instrument'] AS instrument, confidence,
    field['version']::DOUBLE AS version, field['bright_t31']::DOUBLE AS bright_t31, field['frp']::DOUBLE AS frp,
    field['daynight'] AS daynight, type, country, year(acq_date)::INT AS year, month(acq_date)::INT AS month
FROM checked_lines
WHERE reason IS NULL
