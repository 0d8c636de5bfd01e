-- uses: daily_latest
SELECT a.uf, a.codigo_tempo_wmo AS from_code, b.codigo_tempo_wmo AS to_code, count(*) AS transition_count,
    count(*) / sum(count(*)) OVER (PARTITION BY a.uf, a.codigo_tempo_wmo) AS probability
FROM daily_latest a JOIN daily_latest b ON a.codigo_ibge = b.codigo_ibge AND a.data + 1 = b.data
WHERE a.codigo_tempo_wmo IS NOT NULL AND b.codigo_tempo_wmo IS NOT NULL
GROUP BY a.uf, a.codigo_tempo_wmo, b.codigo_tempo_wmo
