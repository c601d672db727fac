SELECT acq_timestamp, country, type::BIGINT AS observation_type, area_km2,
    density_km2, density_mi2, population, land_area_km2, land_area_mi2
FROM facts
