SELECT * FROM raw_horario
QUALIFY coalesce(landed_at >= max(landed_at) FILTER (origem <> 'replay') OVER (PARTITION BY data_referencia),
    true)
