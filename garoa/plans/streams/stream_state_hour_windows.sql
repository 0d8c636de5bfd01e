-- uses: typed_hourly
SELECT uf, time_bucket(INTERVAL 6 HOUR, data_hora) AS window_start, count(*) AS reading_count,
    avg(temperatura_c) AS temp_mean_c, max(temperatura_c) AS temp_max_c, count(*)
    FILTER (precipitacao_mm > 0) AS wet_readings
FROM (
    SELECT * FROM typed_hourly
    WHERE data_hora = date_trunc('hour', data_hora) AND timezone('America/Sao_Paulo',
        ingested_at) <= data_hora + INTERVAL 72 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY municipio, uf, latitude, longitude, data_hora
        ORDER BY ingested_at DESC, temperatura_c DESC, umidade_relativa DESC, precipitacao_mm DESC,
            velocidade_vento_ms DESC
    ) = 1
)
GROUP BY ALL
