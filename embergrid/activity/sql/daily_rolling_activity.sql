WITH calendar AS (
    SELECT country, unnest(generate_series(min(acq_date), max(acq_date), INTERVAL 1 DAY))::DATE AS acq_date
    FROM fires
    GROUP BY country
),
series AS (
    SELECT country, acq_date, count(type) AS n_fires,
        (sum(count(type)) OVER (PARTITION BY country ORDER BY acq_date ROWS 6 PRECEDING))::BIGINT AS fires_7d,
        (sum(count(type)) OVER (PARTITION BY country, year(acq_date) ORDER BY acq_date))::BIGINT AS fires_ytd
    FROM calendar LEFT JOIN fires USING (country, acq_date)
    GROUP BY country, acq_date
)
SELECT s.*, p.fires_ytd AS previous_ytd
FROM series s LEFT JOIN series p ON p.country = s.country AND p.acq_date = (s.acq_date - INTERVAL 1 YEAR)::DATE
