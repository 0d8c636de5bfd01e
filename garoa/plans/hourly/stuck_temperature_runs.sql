-- uses: hourly_latest
SELECT municipio, uf, latitude, longitude, min(data_hora) AS first_hour, max(data_hora) AS last_hour,
    count(*) AS hour_count, temperatura_c
FROM (
    SELECT *, data_hora - to_hours(row_number() OVER (PARTITION BY municipio, uf, latitude, longitude,
        temperatura_c ORDER BY data_hora)) AS run
    FROM hourly_latest
    WHERE temperatura_c IS NOT NULL
)
GROUP BY municipio, uf, latitude, longitude, temperatura_c, run
HAVING count(*) >= 6
