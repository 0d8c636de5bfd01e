SELECT * EXCLUDE (ingested_at),
    year(data_hora)::INT AS ano, month(data_hora)::INT AS mes, day(data_hora)::INT AS dia, ingested_at
FROM (
    SELECT
        CASE WHEN regexp_full_match(trim(data_hora, ' '),
            '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
            AND trim(data_hora, ' ') >= '0001'
            THEN try_cast(left(trim(data_hora, ' ') || ':00', 19) AS TIMESTAMP) END AS data_hora,
        upper(replace(municipio, 'ß', 'SS')) AS municipio,
        estados.uf,
        if(isfinite(latitude), latitude, NULL) AS latitude,
        if(isfinite(longitude), longitude, NULL) AS longitude,
        if(isfinite(temperatura_c), temperatura_c, NULL) AS temperatura_c,
        if(isfinite(umidade_relativa), umidade_relativa, NULL) AS umidade_relativa,
        if(isfinite(precipitacao_mm), precipitacao_mm, NULL) AS precipitacao_mm,
        if(isfinite(velocidade_vento_ms), velocidade_vento_ms, NULL) AS velocidade_vento_ms,
        landed_at AS ingested_at
    FROM raw_horario LEFT JOIN estados ON raw_horario.uf = estados.nome_uf
)
