SELECT country, acq_year, observation_type_description, count(*) AS n_values,
    quantile_cont(brightness, 0.25) AS p25_kelvin, quantile_cont(brightness, 0.5) AS p50_kelvin,
    quantile_cont(brightness, 0.75) AS p75_kelvin, quantile_cont(brightness, 0.99) AS p99_kelvin
FROM facts
WHERE brightness IS NOT NULL
GROUP BY ALL
