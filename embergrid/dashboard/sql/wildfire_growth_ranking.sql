WITH counts AS (
    SELECT country, count(*) FILTER (acq_year = 2023) AS n_fires, count(*) FILTER (acq_year = 2022) AS n_previous,
        (n_fires - n_previous) / nullif(n_previous, 0) AS growth
    FROM facts
    WHERE type = 0
    GROUP BY country
    HAVING n_fires > 0 AND n_previous > 0
)
SELECT 'rising' AS direction, (row_number() OVER (ORDER BY growth DESC, country))::INT AS rank, *
FROM counts QUALIFY rank <= 5
UNION ALL
SELECT 'falling', (row_number() OVER (ORDER BY growth, country))::INT AS rank, *
FROM counts QUALIFY rank <= 5
