-- uses: typed_daily
WITH landings AS (
    SELECT codigo_ibge, data, ingested_at, struct_pack(temp_max_c, temp_min_c, sensacao_termica_max_c,
        sensacao_termica_min_c, precipitacao_total_mm, chuva_mm, neve_mm, vento_velocidade_max_kmh,
        rajadas_vento_max_kmh, vento_direcao_dominante_graus, radiacao_solar_mj_m2,
        codigo_tempo_wmo) AS content
    FROM typed_daily
    WHERE codigo_ibge IS NOT NULL AND data IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY codigo_ibge, data, ingested_at ORDER BY temp_max_c DESC,
        temp_min_c DESC, sensacao_termica_max_c DESC, sensacao_termica_min_c DESC, precipitacao_total_mm DESC,
        chuva_mm DESC, neve_mm DESC, vento_velocidade_max_kmh DESC, rajadas_vento_max_kmh DESC,
        vento_direcao_dominante_graus DESC, radiacao_solar_mj_m2 DESC, codigo_tempo_wmo DESC) = 1
),
changes AS (
    SELECT * FROM landings
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY codigo_ibge, data ORDER BY ingested_at)
)
SELECT codigo_ibge, data, (row_number() OVER life)::INT AS version_no, content.*, ingested_at AS valid_from,
    lead(ingested_at) OVER life AS valid_to
FROM changes
WINDOW life AS (PARTITION BY codigo_ibge, data ORDER BY ingested_at)
