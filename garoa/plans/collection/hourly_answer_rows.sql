-- uses: first_hourly_answers
SELECT
    member -> 'time' ->> i AS data_hora,
    nome AS municipio, nome_uf AS uf, latitude, longitude,
    try_cast((member -> 'temperature_2m' -> i)::VARCHAR AS DOUBLE) AS temperatura_c,
    try_cast((member -> 'relative_humidity_2m' -> i)::VARCHAR AS DOUBLE) AS umidade_relativa,
    try_cast((member -> 'precipitation' -> i)::VARCHAR AS DOUBLE) AS precipitacao_mm,
    try_cast((member -> 'wind_speed_10m' -> i)::VARCHAR AS DOUBLE) AS velocidade_vento_ms,
    data_referencia, attempt
FROM (SELECT *, unnest(positions) AS i FROM first_hourly_answers) JOIN municipios USING (codigo_ibge)
