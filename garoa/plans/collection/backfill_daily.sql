-- uses: daily_answer_rows, parsed_calls
SELECT * EXCLUDE (attempt)
FROM daily_answer_rows
SEMI JOIN (
    SELECT codigo_ibge, data_referencia, min(attempt) AS attempt
    FROM parsed_calls
    WHERE grain = 'diario' AND endpoint = 'archive' AND attempt BETWEEN 1 AND 3 AND answered AND NOT uneven
    GROUP BY ALL
) USING (codigo_ibge, data_referencia, attempt)
WHERE data_referencia BETWEEN DATE '2025-11-05' AND DATE '2025-11-11'
