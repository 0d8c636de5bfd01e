-- uses: typed_hourly
SELECT * FROM typed_hourly
WHERE data_hora = date_trunc('hour', data_hora)
QUALIFY row_number() OVER (
    PARTITION BY municipio, uf, latitude, longitude, data_hora
    ORDER BY ingested_at DESC, temperatura_c DESC, umidade_relativa DESC, precipitacao_mm DESC,
        velocidade_vento_ms DESC
) = 1
