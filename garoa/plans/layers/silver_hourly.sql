-- uses: typed_hourly
SELECT * REPLACE (
    coalesce(temperatura_c, 0) AS temperatura_c,
    coalesce(umidade_relativa, 0) AS umidade_relativa,
    coalesce(precipitacao_mm, 0) AS precipitacao_mm,
    coalesce(velocidade_vento_ms, 0) AS velocidade_vento_ms
)
FROM typed_hourly
