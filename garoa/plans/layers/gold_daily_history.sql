-- uses: silver_daily
SELECT
    * EXCLUDE (ano, mes, dia, ingested_at),
    temp_max_c - temp_min_c AS amplitude_termica_c,
    (sensacao_termica_max_c + sensacao_termica_min_c) / 2 AS sensacao_termica_media_c,
    (chuva_mm > 0)::INT AS teve_chuva,
    ['baixa', 'moderada', 'alta'][1 + (precipitacao_total_mm > 5)::INT
        + (precipitacao_total_mm > 20)::INT] AS classificacao_chuva,
    ['frio', 'agradavel', 'quente', 'muito_quente'][1 + (temp_max_c >= 18)::INT + (temp_max_c > 30)::INT
        + (temp_max_c > 35)::INT] AS classificacao_temperatura,
    radiacao_solar_mj_m2 * 0.2778 AS radiacao_solar_kwh_m2,
    ano, mes, dia, ingested_at
FROM silver_daily
