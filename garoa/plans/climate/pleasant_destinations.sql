-- uses: daily_latest
SELECT mes, (row_number() OVER (PARTITION BY mes ORDER BY pleasant_share DESC, day_count DESC,
    codigo_ibge))::INT AS standing, codigo_ibge, nome, nome_uf, day_count, pleasant_days, pleasant_share
FROM (
    SELECT codigo_ibge, mes, count(*) AS day_count, count(*) FILTER (temp_max_c BETWEEN 18 AND 30
        AND precipitacao_total_mm <= 5) AS pleasant_days, pleasant_days / day_count AS pleasant_share
    FROM daily_latest
    WHERE temp_max_c IS NOT NULL AND precipitacao_total_mm IS NOT NULL
    GROUP BY codigo_ibge, mes
) JOIN municipios USING (codigo_ibge)
WHERE day_count >= 15
QUALIFY standing <= 10
