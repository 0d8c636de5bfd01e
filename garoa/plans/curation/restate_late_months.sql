-- uses: typed_daily, daily_latest
WITH earlier AS (
    SELECT * FROM (SELECT * FROM typed_daily WHERE ingested_at < TIMESTAMPTZ '2025-11-03 00:00:00+00')
    WHERE codigo_ibge IS NOT NULL AND data IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY codigo_ibge, data
        ORDER BY ingested_at DESC, temp_max_c DESC, temp_min_c DESC, sensacao_termica_max_c DESC,
            sensacao_termica_min_c DESC, precipitacao_total_mm DESC, chuva_mm DESC, neve_mm DESC,
            vento_velocidade_max_kmh DESC, rajadas_vento_max_kmh DESC, vento_direcao_dominante_graus DESC,
            radiacao_solar_mj_m2 DESC, codigo_tempo_wmo DESC, latitude DESC, longitude DESC, municipio DESC,
            uf DESC
    ) = 1
),
states AS (
    SELECT is_after, codigo_ibge, data, ano, mes, struct_pack(temp_max_c, temp_min_c, sensacao_termica_max_c,
        sensacao_termica_min_c, precipitacao_total_mm, chuva_mm, neve_mm, vento_velocidade_max_kmh,
        rajadas_vento_max_kmh, vento_direcao_dominante_graus, radiacao_solar_mj_m2,
        codigo_tempo_wmo) AS content
    FROM (SELECT *, false AS is_after FROM earlier UNION ALL SELECT *, true FROM daily_latest)
)
SELECT a.codigo_ibge, a.ano, a.mes,
    count(*) FILTER (b.data IS NULL) AS days_added,
    count(b.data) FILTER (a.content IS DISTINCT FROM b.content) AS days_revised,
    coalesce(sum(b.content.chuva_mm), 0) AS rain_before_mm,
    coalesce(sum(a.content.chuva_mm), 0) AS rain_after_mm
FROM states a LEFT JOIN states b ON NOT b.is_after AND a.codigo_ibge = b.codigo_ibge AND a.data = b.data
WHERE a.is_after
GROUP BY ALL
HAVING days_added + days_revised > 0
