SELECT * EXCLUDE (m), concat_ws(',',
    if(if(regexp_full_match(trim(data, ' '), '\d{4}-\d\d-\d\d') AND trim(data, ' ') >= '0001',
        try_cast(data AS DATE), NULL) IS NULL, 'bad_date', NULL),
    if(codigo_ibge IS NULL, 'no_code', NULL),
    if(nome_uf IN (SELECT nome_uf FROM estados), NULL, 'unknown_state'),
    if(list_count(m) < 11, 'missing_measure', NULL),
    if(abs(m[1]) > 60 OR abs(m[2]) > 60, 'temperature_range', NULL),
    if(m[2] > m[1], 'min_above_max', NULL),
    if(list_min(m[5:9]) < 0 OR m[11] < 0, 'negative_amount', NULL),
    if(m[6] > m[5], 'rain_above_total', NULL),
    if(m[10] NOT BETWEEN 0 AND 360, 'direction_range', NULL)
) AS broken_rules
FROM (SELECT *, [if(isfinite(value), value, NULL) FOR value IN [temp_max_c, temp_min_c,
    sensacao_termica_max_c, sensacao_termica_min_c, precipitacao_total_mm, chuva_mm, neve_mm,
    vento_velocidade_max_kmh, rajadas_vento_max_kmh, vento_direcao_dominante_graus,
    radiacao_solar_mj_m2]] AS m FROM raw_diario)
WHERE broken_rules <> ''
