-- uses: first_hourly_answers
SELECT codigo_ibge, data_referencia, coalesce(attempt, 3) AS attempts, coalesce(endpoint,
    'failed') AS supplied_by, coalesce(len(positions), 0)::INT AS row_count
FROM (SELECT DISTINCT codigo_ibge, data_referencia FROM api_calls WHERE grain = 'horario')
LEFT JOIN (SELECT * FROM first_hourly_answers WHERE attempt <= 3) USING (codigo_ibge, data_referencia)
