-- uses: hourly_latest
WITH wet AS (
    SELECT *, coalesce(data_hora > lag(data_hora) OVER (PARTITION BY municipio, uf, latitude, longitude
        ORDER BY data_hora) + INTERVAL 3 HOUR, true) AS begins
    FROM hourly_latest
    WHERE precipitacao_mm > 0
)
SELECT municipio, uf, latitude, longitude, first_hour, max(data_hora) AS last_hour, count(*) AS wet_hours,
    sum(precipitacao_mm) AS total_mm, max(precipitacao_mm) AS peak_hour_mm
FROM (SELECT *, max(data_hora) FILTER (begins) OVER (PARTITION BY municipio, uf, latitude, longitude
    ORDER BY data_hora) AS first_hour FROM wet)
GROUP BY ALL
