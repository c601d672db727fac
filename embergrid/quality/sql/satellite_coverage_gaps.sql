WITH calendar AS (
    SELECT unnest(generate_series(min(acq_date), max(acq_date), INTERVAL 1 DAY))::DATE AS acq_date FROM valid_detections
),
silent AS (
    SELECT own, acq_date, count(*) FILTER (satellite = other) AS n_other,
        acq_date - (row_number() OVER (PARTITION BY own ORDER BY acq_date))::INT AS run
    FROM calendar LEFT JOIN valid_detections USING (acq_date),
        (VALUES ('Terra', 'Aqua'), ('Aqua', 'Terra')) s(own, other)
    GROUP BY own, acq_date
    HAVING count(*) FILTER (satellite = own) = 0
)
SELECT own AS satellite, min(acq_date) AS gap_start, max(acq_date) AS gap_end, count(*)::INT AS n_days,
    sum(n_other)::BIGINT AS n_other
FROM silent
GROUP BY own, run
