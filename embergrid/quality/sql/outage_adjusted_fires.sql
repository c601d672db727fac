WITH days AS (
    SELECT acq_date, count(*) FILTER (satellite = 'Terra') > 0 AS terra_up,
        count(*) FILTER (satellite = 'Aqua') > 0 AS aqua_up
    FROM valid_detections
    GROUP BY acq_date
),
usual AS (
    SELECT country, count(*) FILTER (satellite = 'Terra') AS terra, count(*) FILTER (satellite = 'Aqua') AS aqua
    FROM fires JOIN days USING (acq_date)
    WHERE terra_up AND aqua_up
    GROUP BY country
)
SELECT country, acq_year, count(*) AS n_fires,
    sum(CASE
        WHEN satellite = 'Terra' AND NOT aqua_up AND terra > 0 THEN aqua / terra
        WHEN satellite = 'Aqua' AND NOT terra_up AND aqua > 0 THEN terra / aqua
        ELSE 0
    END) AS missed_fires,
    n_fires + missed_fires AS adjusted_fires
FROM fires JOIN days USING (acq_date) LEFT JOIN usual USING (country)
GROUP BY country, acq_year
