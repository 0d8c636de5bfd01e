-- uses: hourly_latest
WITH listed AS (
    SELECT codigo_ibge, upper(replace(nome, 'ß', 'SS')) AS municipio, uf, if(isfinite(latitude), latitude,
        NULL) AS latitude, if(isfinite(longitude), longitude, NULL) AS longitude
    FROM municipios LEFT JOIN estados USING (nome_uf)
),
matched AS (
    SELECT *,
        (SELECT list(codigo_ibge) FROM listed l WHERE l.municipio IS NOT DISTINCT FROM h.municipio
            AND l.uf IS NOT DISTINCT FROM h.uf AND l.latitude IS NOT DISTINCT FROM h.latitude
            AND l.longitude IS NOT DISTINCT FROM h.longitude) AS by_place,
        (SELECT list(codigo_ibge) FROM listed l WHERE l.municipio = h.municipio AND l.uf = h.uf) AS by_name
    FROM hourly_latest h
)
SELECT data_hora, municipio, uf, latitude, longitude, temperatura_c, umidade_relativa, precipitacao_mm,
    velocidade_vento_ms,
    if(len(codes) = 1, codes[1], NULL) AS codigo_ibge,
    CASE WHEN codes IS NULL THEN 'unknown' WHEN len(codes) > 1 THEN 'ambiguous' WHEN by_place IS NULL
        THEN 'name' ELSE 'place' END AS matched_by
FROM (SELECT *, coalesce(by_place, by_name) AS codes FROM matched)
