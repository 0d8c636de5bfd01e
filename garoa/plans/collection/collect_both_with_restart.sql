-- uses: pending_days, pending_request_grid, daily_fetch_outcomes, first_hourly_answers
SELECT grain, data_referencia,
    count(codigo_ibge) AS attempted,
    count(codigo_ibge) - count(row_count) AS failed,
    count(*) FILTER (row_count = 0) AS without_rows,
    coalesce(sum(row_count), 0)::BIGINT AS landed_rows,
    DATE '2025-11-13' AS marker
FROM (SELECT unnest(['diario', 'horario']) AS grain, data_referencia FROM pending_days)
LEFT JOIN pending_request_grid USING (grain, data_referencia)
LEFT JOIN (
    SELECT 'diario' AS grain, codigo_ibge, data_referencia, row_count
    FROM daily_fetch_outcomes
    WHERE outcome IN ('ok', 'empty')
    UNION ALL
    SELECT 'horario', codigo_ibge, data_referencia, coalesce(len(positions), 0)
    FROM first_hourly_answers
    WHERE attempt = 1
) USING (grain, codigo_ibge, data_referencia)
GROUP BY ALL
