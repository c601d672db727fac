WITH days AS (SELECT country, acq_date, count(*) AS n FROM fires GROUP BY ALL),
thresholds AS (
    SELECT country, list(n ORDER BY n)[ceil(95 * count(*) / 100)::BIGINT] AS threshold FROM days GROUP BY country
),
extreme AS (
    SELECT *, acq_date - (row_number() OVER (PARTITION BY country ORDER BY acq_date))::INT AS run
    FROM days JOIN thresholds USING (country)
    WHERE n >= threshold
)
SELECT country, min(acq_date) AS start_date, max(acq_date) AS end_date, count(*)::INT AS n_days,
    sum(n)::BIGINT AS n_fires, max(n) AS peak_fires, threshold
FROM extreme
GROUP BY country, run, threshold
HAVING count(*) >= 2
