SELECT country, observation_type_description,
    hour(acq_timestamp + to_minutes(floor(4 * longitude)::BIGINT))::INT AS solar_hour, count(*) AS n_detections,
    count(*) / sum(count(*)) OVER (PARTITION BY country, observation_type_description) AS share, avg(frp) AS avg_frp
FROM valid_detections
WHERE on_globe
GROUP BY country, observation_type_description, solar_hour
