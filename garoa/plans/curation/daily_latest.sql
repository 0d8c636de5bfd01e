-- uses: typed_daily
SELECT * FROM typed_daily
WHERE codigo_ibge IS NOT NULL AND data IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY codigo_ibge, data
    ORDER BY ingested_at DESC, temp_max_c DESC, temp_min_c DESC, sensacao_termica_max_c DESC,
        sensacao_termica_min_c DESC, precipitacao_total_mm DESC, chuva_mm DESC, neve_mm DESC,
        vento_velocidade_max_kmh DESC, rajadas_vento_max_kmh DESC, vento_direcao_dominante_graus DESC,
        radiacao_solar_mj_m2 DESC, codigo_tempo_wmo DESC, latitude DESC, longitude DESC, municipio DESC,
        uf DESC
) = 1
