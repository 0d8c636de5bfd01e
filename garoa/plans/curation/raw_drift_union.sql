SELECT *, NULL::DOUBLE AS uv_index_max, NULL::DOUBLE AS sunshine_duration, 'standard' AS layout
    FROM raw_diario
UNION ALL BY NAME
SELECT * REPLACE (
    if(regexp_full_match(temp_max_c, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
        try_cast(temp_max_c AS DOUBLE), NULL) AS temp_max_c,
    if(regexp_full_match(radiacao_solar_mj_m2, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
        try_cast(radiacao_solar_mj_m2 AS DOUBLE), NULL) AS radiacao_solar_mj_m2,
    if(codigo_tempo_wmo = floor(codigo_tempo_wmo), try_cast(codigo_tempo_wmo AS INT),
        NULL) AS codigo_tempo_wmo
), 'drifted' AS layout
FROM raw_diario_drift
