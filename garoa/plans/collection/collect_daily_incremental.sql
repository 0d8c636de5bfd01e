-- uses: daily_answer_rows, daily_fetch_outcomes, pending_days
SELECT * EXCLUDE (attempt)
FROM daily_answer_rows
SEMI JOIN (SELECT *, attempts AS attempt FROM daily_fetch_outcomes) USING (codigo_ibge, data_referencia,
    attempt)
SEMI JOIN pending_days USING (data_referencia)
