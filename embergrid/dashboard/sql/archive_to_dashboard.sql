SELECT location AS country, year(acq_date) AS acq_year,
    CASE type
        WHEN 0 THEN 'presumed vegetation fire' WHEN 1 THEN 'active volcano'
        WHEN 2 THEN 'other static land source' WHEN 3 THEN 'offshore' ELSE 'unknown'
    END AS observation_type_description,
    count(*) AS n_detections,
    sum(field['scan']::DOUBLE * field['track']::DOUBLE) AS total_area_km2,
    avg(field['brightness']::DOUBLE) AS avg_kelvin
FROM checked_lines l JOIN population_lookup ON location = CASE l.country
    WHEN 'United_States' THEN 'United States' WHEN 'Russian_Federation' THEN 'Russia' ELSE l.country
END
WHERE reason IS NULL AND file_path IN (SELECT file_path FROM wanted_files)
GROUP BY ALL
