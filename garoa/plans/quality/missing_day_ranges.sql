-- uses: daily_latest
WITH expected AS (
    SELECT codigo_ibge, unnest(generate_series(min(data), (SELECT max(data) FROM daily_latest),
        INTERVAL 1 DAY))::DATE AS data
    FROM daily_latest
    GROUP BY codigo_ibge
),
missing AS (
    SELECT *, data - (row_number() OVER (PARTITION BY codigo_ibge ORDER BY data))::INT AS run
    FROM expected
    ANTI JOIN (SELECT * FROM daily_latest WHERE coalesce(temp_max_c, temp_min_c, sensacao_termica_max_c,
        sensacao_termica_min_c, precipitacao_total_mm, chuva_mm, neve_mm, vento_velocidade_max_kmh,
        rajadas_vento_max_kmh, vento_direcao_dominante_graus, radiacao_solar_mj_m2) IS NOT NULL)
        USING (codigo_ibge, data)
)
SELECT codigo_ibge, min(data) AS first_day, max(data) AS last_day, count(*)::INT AS day_count,
    max(data) = (SELECT max(data) FROM daily_latest) AS still_open
FROM missing
GROUP BY codigo_ibge, run
