-- uses: daily_latest, extreme_kinds
SELECT data, ano, codigo_ibge, municipio, uf, tipo_extremo, valor, valor * direction AS score
FROM (
    SELECT *, unnest([temp_max_c, temp_min_c, precipitacao_total_mm, vento_velocidade_max_kmh,
        rajadas_vento_max_kmh, radiacao_solar_mj_m2]) AS valor, unnest(range(1, 7)) AS slot
    FROM daily_latest
) JOIN extreme_kinds USING (slot)
WHERE valor IS NOT NULL
