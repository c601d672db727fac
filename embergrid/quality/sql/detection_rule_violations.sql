WITH checks AS (
    SELECT country, unnest([
        {'rule': 'missing_date', 'blocking': true, 'broken': acq_date IS NULL},
        {'rule': 'missing_confidence', 'blocking': true, 'broken': confidence IS NULL},
        {'rule': 'missing_type', 'blocking': true, 'broken': type IS NULL},
        {'rule': 'bad_time', 'blocking': true,
            'broken': acq_time IS NULL OR acq_time < 0 OR acq_time > 2359 OR acq_time % 100 > 59},
        {'rule': 'bad_position', 'blocking': false, 'broken': NOT on_globe},
        {'rule': 'confidence_range', 'blocking': false, 'broken': confidence < 0 OR confidence > 100},
        {'rule': 'unknown_type', 'blocking': false, 'broken': type < 0 OR type > 3},
        {'rule': 'bad_footprint', 'blocking': false, 'broken': coalesce(scan, 0) <= 0 OR coalesce(track, 0) <= 0},
        {'rule': 'negative_frp', 'blocking': false, 'broken': frp < 0},
        {'rule': 'bad_satellite', 'blocking': false, 'broken': coalesce(satellite, '') NOT IN ('Terra', 'Aqua')},
        {'rule': 'bad_daynight', 'blocking': false, 'broken': coalesce(daynight, '') NOT IN ('D', 'N')}
    ], recursive := true)
    FROM raw_detections
)
SELECT country, rule, count(*) FILTER (broken) AS n_violations, count(*) AS n_rows, blocking
FROM checks
GROUP BY ALL
