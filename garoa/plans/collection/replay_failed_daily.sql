-- uses: collect_daily_incremental, daily_answer_rows, daily_fetch_outcomes, parsed_calls, pending_days
SELECT *, 'incremental' AS origem FROM collect_daily_incremental
UNION ALL
SELECT * EXCLUDE (attempt), 'replay'
FROM daily_answer_rows
SEMI JOIN pending_days USING (data_referencia)
ANTI JOIN (SELECT * FROM daily_fetch_outcomes WHERE outcome IN ('ok', 'empty')) USING (codigo_ibge, data_referencia)
SEMI JOIN (
    SELECT codigo_ibge, data_referencia, min(attempt) AS attempt
    FROM parsed_calls
    WHERE grain = 'diario' AND endpoint = 'archive' AND attempt BETWEEN 6 AND 8 AND answered
    GROUP BY ALL
) USING (codigo_ibge, data_referencia, attempt)
