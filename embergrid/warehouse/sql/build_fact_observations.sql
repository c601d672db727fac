SELECT acq_timestamp, acq_year, country, type::BIGINT AS observation_type, observation_type_description,
    brightness AS brightness_kelvin, area_km2, location, land_area_km2
FROM facts
