-- uses: typed_daily
SELECT uf, ano, mes, measure_name, count(*) AS row_count, count(*) - count(value) AS missing_count, count(*)
    FILTER (value = 0) AS true_zero_count, avg(coalesce(value, 0)) AS mean_filled, avg(value) AS mean_observed
FROM typed_daily UNPIVOT INCLUDE NULLS (value FOR measure_name IN (temp_max_c, temp_min_c,
    sensacao_termica_max_c, sensacao_termica_min_c, precipitacao_total_mm, chuva_mm, neve_mm,
    vento_velocidade_max_kmh, rajadas_vento_max_kmh, vento_direcao_dominante_graus, radiacao_solar_mj_m2))
GROUP BY ALL
