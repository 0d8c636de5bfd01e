-- uses: parsed_calls
WITH calls AS (SELECT * FROM parsed_calls WHERE grain = 'diario' AND endpoint = 'archive'),
made AS (
    SELECT codigo_ibge, data_referencia, coalesce(min(attempt) FILTER (answered AND attempt BETWEEN 1 AND 5),
        5) AS attempt
    FROM calls
    GROUP BY ALL
)
SELECT
    codigo_ibge, data_referencia, attempt AS attempts, 5 * attempt * (attempt - 1) // 2 AS waited_s,
        status AS last_status,
    CASE
        WHEN answered IS NOT TRUE THEN 'exhausted'
        WHEN member IS NULL THEN 'no_daily'
        WHEN uneven THEN 'uneven'
        WHEN json_array_length(member -> 'time') > 0 THEN 'ok'
        ELSE 'empty'
    END AS outcome,
    if(outcome = 'ok', json_array_length(member -> 'time'), 0)::INT AS row_count
FROM made LEFT JOIN calls USING (codigo_ibge, data_referencia, attempt)
