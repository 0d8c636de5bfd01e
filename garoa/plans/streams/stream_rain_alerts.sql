-- uses: hourly_latest
SELECT municipio, uf, latitude, longitude, window_start, round(sum(precipitacao_mm), 6) AS total_mm,
    count(precipitacao_mm) AS hour_count, max(precipitacao_mm) AS peak_hour_mm
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, data_hora) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM hourly_latest)
GROUP BY ALL
HAVING total_mm > 20
