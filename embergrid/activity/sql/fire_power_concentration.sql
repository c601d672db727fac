WITH placed AS (
    SELECT acq_year, frp, row_number() OVER (PARTITION BY acq_year ORDER BY frp) AS place,
        count(*) OVER (PARTITION BY acq_year) AS n
    FROM fires
    WHERE frp > 0
)
SELECT acq_year, n AS n_fires, sum(frp) AS total_frp,
    sum(frp) FILTER (place > n - ceil(n / 100)) / total_frp AS top1_share,
    sum(frp) FILTER (place > n - ceil(n / 10)) / total_frp AS top10_share,
    2 * sum(frp * place) / (n * total_frp) - (n + 1) / n AS gini
FROM placed
GROUP BY acq_year, n
