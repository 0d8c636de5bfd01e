-- uses: daily_means
WITH usable AS (SELECT * FROM daily_means WHERE temp_media IS NOT NULL AND chuva_mm IS NOT NULL)
SELECT a.codigo_ibge, a.ano, a.mes, count(*) AS paired_days, avg(a.temp_media) AS temp_mean_c,
    avg(b.temp_media) AS temp_mean_prior_c, avg(a.temp_media) - avg(b.temp_media) AS temp_change_c,
    sum(a.chuva_mm) AS rain_mm, sum(b.chuva_mm) AS rain_prior_mm
FROM usable a JOIN usable b ON a.codigo_ibge = b.codigo_ibge AND a.ano = b.ano + 1 AND a.mes = b.mes
    AND a.dia = b.dia
GROUP BY ALL
