SELECT acq_timestamp, country_name AS country, brightness AS brightness_kelvin,
    brightness - 273.15 AS brightness_celsius, (brightness - 273.15) * 9 / 5 + 32 AS brightness_fahrenheit
FROM valid_detections
