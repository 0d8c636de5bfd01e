SELECT *, (SELECT uf FROM estados WHERE upper(strip_accents(trim(state_text, ' '))) IN (uf,
    upper(strip_accents(nome_uf)))) AS suggested_uf
FROM (
    SELECT grain, state_text, count(*) AS row_count, min(data_referencia) AS first_day,
        max(data_referencia) AS last_day
    FROM (
        SELECT 'diario' AS grain, nome_uf AS state_text, data_referencia FROM raw_diario
        UNION ALL SELECT 'horario', uf, data_referencia FROM raw_horario
    ) ANTI JOIN estados ON state_text = nome_uf
    GROUP BY ALL
)
