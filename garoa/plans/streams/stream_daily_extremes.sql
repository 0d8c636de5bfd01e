-- uses: daily_contenders
SELECT data, tipo_extremo, codigo_ibge, municipio, uf, valor
FROM daily_contenders
QUALIFY score = max(score) OVER (PARTITION BY data, tipo_extremo)
