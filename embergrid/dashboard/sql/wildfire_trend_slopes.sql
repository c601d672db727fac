WITH counts AS (SELECT country, acq_year, count(*) AS n FROM facts WHERE type = 0 GROUP BY ALL)
SELECT country, count(*)::INT AS n_years, avg(n) AS mean_fires, regr_slope(n, acq_year) AS slope,
    slope / mean_fires AS relative_slope, if(min(n) < max(n), regr_r2(n, acq_year), NULL) AS r_squared
FROM counts
GROUP BY country
HAVING count(*) >= 3
