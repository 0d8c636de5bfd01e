-- uses: silver_daily, silver_hourly, gold_daily_history, gold_daily_extremes, gold_daily_trends, gold_hourly_analytics
SELECT table_name, data, year(data)::INT AS ano, month(data)::INT AS mes, ingested_at, control
FROM (
    SELECT 'bronze.clima_diario' AS table_name, NULL::DATE AS data, ingested_at, NULL::DOUBLE AS control
        FROM silver_daily
    UNION ALL SELECT 'bronze.clima_horario', NULL, ingested_at, NULL FROM silver_hourly
    UNION ALL SELECT 'silver.clima_diario', data, ingested_at, precipitacao_total_mm FROM silver_daily
    UNION ALL SELECT 'silver.clima_horario', data_hora::DATE, ingested_at, precipitacao_mm FROM silver_hourly
    UNION ALL SELECT 'gold.clima_diario_historico', data, ingested_at, radiacao_solar_kwh_m2 FROM gold_daily_history
    UNION ALL SELECT 'gold.clima_extremos', data, ingested_at, valor FROM gold_daily_extremes
    UNION ALL SELECT 'gold.clima_tendencias', data, ingested_at, chuva_30d FROM gold_daily_trends
    UNION ALL SELECT 'gold.clima_horario_analitico', data, ingested_at, teve_chuva FROM gold_hourly_analytics
)
