-- uses: silver_daily, extreme_kinds
SELECT data, codigo_ibge, municipio, uf, latitude, longitude, temp_max_c, temp_min_c, precipitacao_total_mm,
    vento_velocidade_max_kmh, rajadas_vento_max_kmh, radiacao_solar_mj_m2, ano, mes, dia, ingested_at,
    tipo_extremo, valor
FROM (
    SELECT *, unnest([temp_max_c, temp_min_c, precipitacao_total_mm, vento_velocidade_max_kmh,
        rajadas_vento_max_kmh, radiacao_solar_mj_m2]) AS valor, unnest(range(1, 7)) AS slot
    FROM silver_daily
    WHERE data IS NOT NULL
) JOIN extreme_kinds USING (slot)
QUALIFY rank() OVER (PARTITION BY data, slot ORDER BY valor * direction DESC) = 1
