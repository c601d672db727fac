WITH places AS (
    SELECT location, max(population) AS population, max(land_area_km2) AS land FROM population_lookup GROUP BY location
),
rates AS (
    SELECT location AS country, acq_year, count(*) AS n_fires,
        if(population > 0, count(*) * 1000000 / population, NULL) AS per_million_people,
        if(land > 0, count(*) * 1000 / land, NULL) AS per_1000_km2
    FROM fires JOIN places ON location = country_name
    GROUP BY location, acq_year, population, land
)
SELECT *,
    if(per_million_people IS NULL, NULL,
        rank() OVER (PARTITION BY acq_year ORDER BY per_million_people DESC NULLS LAST))::INT AS rank
FROM rates
