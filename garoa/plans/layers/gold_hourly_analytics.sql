-- uses: silver_hourly
SELECT
    data_hora,
    data_hora::DATE AS data,
    * EXCLUDE (data_hora),
    hour(data_hora)::INT AS hora,
    ['madrugada', 'manha', 'tarde', 'noite'][1 + coalesce((hora >= 5)::INT + (hora >= 12)::INT
        + (hora >= 18)::INT, 0)] AS periodo_dia,
    (precipitacao_mm > 0)::INT AS teve_chuva,
    ['frio', 'agradavel', 'quente', 'muito_quente'][1 + (temperatura_c >= 15)::INT + (temperatura_c > 25)::INT
        + (temperatura_c > 32)::INT] AS classificacao_temperatura
FROM silver_hourly
