SELECT acq_year, country, count(*) - count(message_id) AS n_before, count(*) AS n_after,
    sum(area_km2) AS total_area_km2, acq_year IN (SELECT acq_year FROM message_facts) AS year_touched
FROM (FROM facts UNION ALL FROM message_facts)
GROUP BY acq_year, country
