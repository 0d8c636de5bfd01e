-- uses: daily_latest
SELECT uf, floor(vento_direcao_dominante_graus / 22.5 + 0.5)::INT % 16 AS sector, count(*) AS day_count,
    count(*) / sum(count(*)) OVER (PARTITION BY uf) AS day_share,
    avg(vento_velocidade_max_kmh) AS speed_mean_kmh, max(rajadas_vento_max_kmh) AS gust_max_kmh
FROM daily_latest
WHERE vento_direcao_dominante_graus BETWEEN 0 AND 360 AND vento_velocidade_max_kmh >= 0
GROUP BY uf, sector
