-- uses: daily_means
SELECT codigo_ibge, ano, mes, last(municipio ORDER BY data) AS municipio, last(uf ORDER BY data) AS uf,
    count(*) AS day_count, avg(temp_media) AS temp_mean_c, min(temp_min_c) AS temp_min_c,
        max(temp_max_c) AS temp_max_c,
    first(data ORDER BY temp_max_c DESC, data) FILTER (temp_max_c IS NOT NULL) AS hottest_day,
    sum(chuva_mm) AS rain_mm, count(*) FILTER (chuva_mm > 0) AS rainy_days,
    sum(radiacao_solar_mj_m2) * 0.2778 AS solar_kwh_m2,
    count(*) FILTER (temp_max_c < 18) AS days_frio,
    count(*) FILTER (temp_max_c BETWEEN 18 AND 30) AS days_agradavel,
    count(*) FILTER (temp_max_c > 30 AND temp_max_c <= 35) AS days_quente,
    count(*) FILTER (temp_max_c > 35) AS days_muito_quente
FROM daily_means
GROUP BY codigo_ibge, ano, mes
