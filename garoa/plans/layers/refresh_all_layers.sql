-- uses: typed_daily, typed_hourly, gold_daily_extremes
SELECT table_name, ano, mes, split_part(table_name, '.', 1) AS quality, count(*) AS row_count,
    max(ingested_at) AS last_ingested_at
FROM (
    SELECT 'bronze.clima_diario' AS table_name, NULL::INT AS ano, NULL::INT AS mes, ingested_at
        FROM typed_daily
    UNION ALL SELECT 'bronze.clima_horario', NULL, NULL, ingested_at FROM typed_hourly
    UNION ALL SELECT unnest(['silver.clima_diario', 'gold.clima_diario_historico', 'gold.clima_tendencias']),
        ano, mes, ingested_at FROM typed_daily
    UNION ALL SELECT unnest(['silver.clima_horario', 'gold.clima_horario_analitico']), ano, mes, ingested_at
        FROM typed_hourly
    UNION ALL SELECT 'gold.clima_extremos', ano, mes, ingested_at FROM gold_daily_extremes
)
GROUP BY ALL
