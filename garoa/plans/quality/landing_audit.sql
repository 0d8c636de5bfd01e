WITH landed AS (
    SELECT 'diario' AS grain, data_referencia, landed_at, origem FROM raw_diario
    UNION ALL SELECT 'horario', data_referencia, landed_at, origem FROM raw_horario
),
calendar AS (
    SELECT grain, unnest(generate_series(min(data_referencia), max(data_referencia),
        INTERVAL 1 DAY))::DATE AS data_referencia
    FROM landed
    GROUP BY grain
)
SELECT grain, data_referencia, count(landed_at) AS row_count,
    count(*) FILTER (origem = 'replay') AS replay_rows,
    count(DISTINCT landed_at) FILTER (origem <> 'replay') AS day_landings,
    count(*) FILTER (timezone('America/Sao_Paulo', landed_at)::DATE > data_referencia + 1) AS late_rows,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM calendar LEFT JOIN landed USING (grain, data_referencia)
GROUP BY ALL
