-- Named subqueries that every statement may use. Timestamps are UTC without a zone.
WITH annotated AS (
    SELECT *,
        acq_date IS NOT NULL AND coalesce(acq_time BETWEEN 0 AND 2359 AND acq_time % 100 < 60, false) AS is_timed,
        is_timed AND confidence IS NOT NULL AND type IS NOT NULL AS is_valid,
        coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS on_globe,
        acq_date::TIMESTAMP + to_minutes(acq_time // 100 * 60 + acq_time % 100) AS acq_timestamp,
        year(acq_date) AS acq_year,
        year(acq_date)::INT AS year,
        month(acq_date)::INT AS month,
        CASE country
            WHEN 'United_States' THEN 'United States' WHEN 'Russian_Federation' THEN 'Russia' ELSE country
        END AS country_name,
        CASE type
            WHEN 0 THEN 'presumed vegetation fire' WHEN 1 THEN 'active volcano'
            WHEN 2 THEN 'other static land source' WHEN 3 THEN 'offshore' ELSE 'unknown'
        END AS observation_type_description
    FROM (
        SELECT * FROM detections
        UNION ALL BY NAME
        SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM detection_feed
    )
),
raw_detections AS (SELECT * FROM annotated WHERE message_id IS NULL),
valid_detections AS (SELECT * FROM raw_detections WHERE is_valid),
fires AS (SELECT * FROM valid_detections WHERE type = 0),
valid_deliveries AS (SELECT * FROM annotated WHERE message_id IS NOT NULL AND is_valid),
valid_messages AS (SELECT DISTINCT * FROM valid_deliveries),
facts AS (
    SELECT d.* REPLACE (country_name AS country), l.*, scan * track AS area_km2
    FROM valid_detections d JOIN population_lookup l ON l.location = d.country_name
),
message_facts AS (
    SELECT m.* REPLACE (country_name AS country), l.*, scan * track AS area_km2
    FROM valid_messages m JOIN population_lookup l ON l.location = m.country_name
),
wanted_files AS (
    SELECT DISTINCT year, country, 'modis_' || year || '_' || country || '.csv' AS file_name,
        'country=' || country || '/' || file_name AS file_path
    FROM selected_years, selected_countries
    WHERE year IS NOT NULL AND country IS NOT NULL
),
split_lines AS (
    SELECT line_id, file_path, line_text, header_line, split_part(file_path, '/', 1)[9:] AS country,
        coalesce(string_split(header_line, ','), []) AS header, string_split(line_text, ',') AS fields,
        map_from_entries([
            (name, nullif(fields[list_position(header, name)], '')) FOR name IN list_distinct(header)
        ]) AS field
    FROM archive_lines JOIN archive_files USING (file_id)
    WHERE ends_with(file_path, 'csv')
),
checked_lines AS (
    SELECT *,
        if(regexp_full_match(field['acq_date'], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND field['acq_date'] >= '0001',
            try_cast(field['acq_date'] AS DATE), NULL) AS acq_date,
        if(regexp_full_match(field['acq_time'], '-?[0-9]+'), try_cast(field['acq_time'] AS INT), NULL) AS acq_time,
        if(regexp_full_match(field['confidence'], '-?[0-9]+'), try_cast(field['confidence'] AS INT), NULL)
            AS confidence,
        if(regexp_full_match(field['type'], '-?[0-9]+'), try_cast(field['type'] AS INT), NULL) AS type,
        CASE
            WHEN line_text = '' THEN 'empty'
            WHEN line_text = header_line THEN 'header'
            WHEN len(fields) != len(header) THEN 'field_count'
            WHEN list_bool_or([
                NOT regexp_full_match(field[name], '-?[0-9]+(\.[0-9]+)?')
                FOR name IN ['latitude', 'longitude', 'brightness', 'scan', 'track', 'version', 'bright_t31', 'frp']
            ]) THEN 'bad_number'
            WHEN acq_date IS NULL THEN 'bad_date'
            WHEN NOT coalesce(acq_time BETWEEN 0 AND 2359 AND acq_time % 100 < 60, false) THEN 'bad_time'
            WHEN confidence IS NULL THEN 'bad_confidence'
            WHEN type IS NULL THEN 'bad_type'
        END AS reason
    FROM split_lines
)
