WITH cells AS (
    SELECT acq_year, least(floor(2 * latitude), 179)::INT AS cell_y,
        if(longitude = 180, -360, floor(2 * longitude))::INT AS cell_x, count(*) AS n
    FROM fires
    WHERE on_globe
    GROUP BY ALL
),
years AS (SELECT acq_year, sum(n) / 259200 AS m, sqrt(sum(n * n) / 259200 - m * m) AS s FROM cells GROUP BY acq_year),
blocks AS (
    SELECT c.acq_year, c.cell_y, c.cell_x, c.n AS n_fires, sum(o.n)::BIGINT AS block_fires,
        if(c.cell_y IN (-180, 179), 6, 9) AS w
    FROM cells c JOIN cells o
        ON o.acq_year = c.acq_year AND abs(o.cell_y - c.cell_y) <= 1 AND abs(o.cell_x - c.cell_x) IN (0, 1, 719)
    GROUP BY ALL
)
SELECT acq_year, cell_y, cell_x, n_fires, block_fires,
    (block_fires - w * m) / (nullif(s, 0) * sqrt((259200 * w - w * w) / 259199)) AS z_score
FROM blocks JOIN years USING (acq_year)
