-- uses: silver_daily
SELECT
    data,
    max(temp_max_c) AS temp_max_maior,
    min(temp_min_c) AS temp_min_menor,
    max(precipitacao_total_mm) AS chuva_maior,
    max(vento_velocidade_max_kmh) AS vento_maior,
    max(rajadas_vento_max_kmh) AS rajada_maior,
    max(radiacao_solar_mj_m2) AS radiacao_maior
FROM silver_daily
WHERE data IS NOT NULL
GROUP BY data
