SELECT data_referencia, coalesce(own, if(len(codes) = 1, codes[1], NULL)) AS codigo_ibge,
    CASE WHEN own IS NOT NULL THEN 'own_code' WHEN len(codes) = 1 THEN 'list' WHEN len(codes) > 1
        THEN 'ambiguous' ELSE 'unknown' END AS found_by,
    count(*) AS row_count, max(landed_at) AS last_landed_at
FROM (
    SELECT data_referencia, landed_at, codigo_ibge AS own, (
        SELECT list(codigo_ibge) FROM municipios m
        WHERE m.nome IS NOT DISTINCT FROM r.nome AND m.nome_uf IS NOT DISTINCT FROM r.nome_uf
            AND m.latitude IS NOT DISTINCT FROM r.latitude AND m.longitude IS NOT DISTINCT FROM r.longitude
    ) AS codes
    FROM raw_diario r
    WHERE codigo_ibge IS NULL OR if(regexp_full_match(trim(data, ' '), '\d{4}-\d\d-\d\d') AND trim(data,
        ' ') >= '0001', try_cast(data AS DATE), NULL) IS NULL
)
GROUP BY ALL
