WITH calendar AS (SELECT DISTINCT country, unnest(range(1, 13)) AS month FROM fires),
quietest AS (
    SELECT country, month AS first_month
    FROM calendar LEFT JOIN fires USING (country, month)
    GROUP BY country, month
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY count(type), month) = 1
),
days AS (
    SELECT country, make_date(acq_year - (month < first_month)::INT, first_month, 1) AS year_start, acq_date,
        count(*) AS n
    FROM fires JOIN quietest USING (country)
    GROUP BY ALL
),
progress AS (
    SELECT *, sum(n) OVER (PARTITION BY country, year_start ORDER BY acq_date) AS so_far,
        sum(n) OVER (PARTITION BY country, year_start) AS total
    FROM days
)
SELECT country, year_start, sum(n)::BIGINT AS n_fires, min(acq_date) FILTER (10 * so_far >= total) AS season_start,
    first(acq_date ORDER BY n DESC, acq_date) AS peak_date,
    min(acq_date) FILTER (10 * so_far >= 9 * total) AS season_end, (season_end - season_start + 1)::INT AS season_days
FROM progress
GROUP BY country, year_start
