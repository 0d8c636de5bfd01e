-- uses: daily_contenders
WITH wins AS (
    SELECT *, count(*) OVER (PARTITION BY uf, data, tipo_extremo, score) AS sharing
    FROM daily_contenders
    WHERE uf IS NOT NULL AND (tipo_extremo <> 'chuva_maior' OR valor > 0)
    QUALIFY score = max(score) OVER (PARTITION BY uf, data, tipo_extremo)
)
SELECT uf, ano, tipo_extremo, codigo_ibge, count(*) AS days_won, count(*)
    FILTER (sharing = 1) AS days_won_alone, (rank() OVER (PARTITION BY uf, ano, tipo_extremo
    ORDER BY count(*) DESC))::INT AS standing
FROM wins
GROUP BY uf, ano, tipo_extremo, codigo_ibge
