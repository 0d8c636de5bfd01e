-- uses: hourly_latest
SELECT municipio, uf, latitude, longitude, data_hora::DATE AS data, count(*) AS hour_count,
    min(temperatura_c) AS temp_min_c, max(temperatura_c) AS temp_max_c, avg(temperatura_c) AS temp_mean_c,
    first(hour(data_hora)::INT ORDER BY temperatura_c DESC, data_hora)
        FILTER (temperatura_c IS NOT NULL) AS hottest_hour,
    avg(umidade_relativa) AS humidity_mean, sum(precipitacao_mm) AS precipitation_mm,
    count(*) FILTER (precipitacao_mm > 0) AS wet_hours, max(velocidade_vento_ms) AS wind_max
FROM hourly_latest
GROUP BY ALL
