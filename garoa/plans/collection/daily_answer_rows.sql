-- uses: parsed_calls
SELECT
    member -> 'time' ->> i AS data,
    try_cast((member -> 'temperature_2m_max' -> i)::VARCHAR AS DOUBLE) AS temp_max_c,
    try_cast((member -> 'temperature_2m_min' -> i)::VARCHAR AS DOUBLE) AS temp_min_c,
    try_cast((member -> 'apparent_temperature_max' -> i)::VARCHAR AS DOUBLE) AS sensacao_termica_max_c,
    try_cast((member -> 'apparent_temperature_min' -> i)::VARCHAR AS DOUBLE) AS sensacao_termica_min_c,
    try_cast((member -> 'precipitation_sum' -> i)::VARCHAR AS DOUBLE) AS precipitacao_total_mm,
    try_cast((member -> 'rain_sum' -> i)::VARCHAR AS DOUBLE) AS chuva_mm,
    try_cast((member -> 'snowfall_sum' -> i)::VARCHAR AS DOUBLE) AS neve_mm,
    try_cast((member -> 'windspeed_10m_max' -> i)::VARCHAR AS DOUBLE) AS vento_velocidade_max_kmh,
    try_cast((member -> 'windgusts_10m_max' -> i)::VARCHAR AS DOUBLE) AS rajadas_vento_max_kmh,
    try_cast((member -> 'winddirection_10m_dominant' -> i)::VARCHAR AS DOUBLE) AS vento_direcao_dominante_graus,
    try_cast((member -> 'shortwave_radiation_sum' -> i)::VARCHAR AS DOUBLE) AS radiacao_solar_mj_m2,
    if(code = floor(code), try_cast(code AS INT), NULL) AS codigo_tempo_wmo,
    codigo_ibge, nome, nome_uf, latitude, longitude, data_referencia, attempt
FROM (
    SELECT *, try_cast((member -> 'weathercode' -> i)::VARCHAR AS DOUBLE) AS code
    FROM (
        SELECT *, unnest(range(json_array_length(member -> 'time')::INT)) AS i
        FROM parsed_calls
        WHERE grain = 'diario' AND endpoint = 'archive' AND NOT uneven
    )
) JOIN municipios USING (codigo_ibge)
