-- uses: typed_daily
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
FROM typed_daily
