-- uses: raw_drift_union
SELECT * REPLACE (
    coalesce(temp_max_c, 0) AS temp_max_c,
    coalesce(temp_min_c, 0) AS temp_min_c,
    coalesce(sensacao_termica_max_c, 0) AS sensacao_termica_max_c,
    coalesce(sensacao_termica_min_c, 0) AS sensacao_termica_min_c,
    coalesce(precipitacao_total_mm, 0) AS precipitacao_total_mm,
    coalesce(chuva_mm, 0) AS chuva_mm,
    coalesce(neve_mm, 0) AS neve_mm,
    coalesce(vento_velocidade_max_kmh, 0) AS vento_velocidade_max_kmh,
    coalesce(rajadas_vento_max_kmh, 0) AS rajadas_vento_max_kmh,
    coalesce(vento_direcao_dominante_graus, 0) AS vento_direcao_dominante_graus,
    coalesce(radiacao_solar_mj_m2, 0) AS radiacao_solar_mj_m2
)
FROM (
    SELECT * EXCLUDE (ingested_at), year(data)::INT AS ano, month(data)::INT AS mes, day(data)::INT AS dia,
        ingested_at
    FROM (
        SELECT
            if(regexp_full_match(trim(data, ' '), '\d{4}-\d\d-\d\d') AND trim(data, ' ') >= '0001',
                try_cast(data AS DATE), NULL) AS data,
            codigo_ibge,
            upper(replace(nome, 'ß', 'SS')) AS municipio,
            uf,
            if(isfinite(latitude), latitude, NULL) AS latitude,
            if(isfinite(longitude), longitude, NULL) AS longitude,
            if(isfinite(temp_max_c), temp_max_c, NULL) AS temp_max_c,
            if(isfinite(temp_min_c), temp_min_c, NULL) AS temp_min_c,
            if(isfinite(sensacao_termica_max_c), sensacao_termica_max_c, NULL) AS sensacao_termica_max_c,
            if(isfinite(sensacao_termica_min_c), sensacao_termica_min_c, NULL) AS sensacao_termica_min_c,
            if(isfinite(precipitacao_total_mm), precipitacao_total_mm, NULL) AS precipitacao_total_mm,
            if(isfinite(chuva_mm), chuva_mm, NULL) AS chuva_mm,
            if(isfinite(neve_mm), neve_mm, NULL) AS neve_mm,
            if(isfinite(vento_velocidade_max_kmh), vento_velocidade_max_kmh,
                NULL) AS vento_velocidade_max_kmh,
            if(isfinite(rajadas_vento_max_kmh), rajadas_vento_max_kmh, NULL) AS rajadas_vento_max_kmh,
            if(isfinite(vento_direcao_dominante_graus), vento_direcao_dominante_graus,
                NULL) AS vento_direcao_dominante_graus,
            if(isfinite(radiacao_solar_mj_m2), radiacao_solar_mj_m2, NULL) AS radiacao_solar_mj_m2,
            codigo_tempo_wmo,
            landed_at AS ingested_at
        FROM raw_drift_union LEFT JOIN estados USING (nome_uf)
    )
)
