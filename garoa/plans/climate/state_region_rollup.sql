-- uses: daily_means
SELECT ano, mes, CASE grouping(regiao, uf) WHEN 0 THEN 'state' WHEN 1 THEN 'region'
    ELSE 'country' END AS area_level, regiao, uf,
    count(DISTINCT codigo_ibge) AS location_count, count(*) AS row_count, avg(temp_media) AS temp_mean_c,
    avg(precipitacao_total_mm) AS precipitation_mean_mm, avg((precipitacao_total_mm > 20)::INT) AS heavy_share
FROM daily_means LEFT JOIN estados USING (uf)
GROUP BY ano, mes, ROLLUP (regiao, uf)
