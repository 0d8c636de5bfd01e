-- uses: typed_daily
SELECT
    * EXCLUDE (position),
    avg(temp_media) OVER short AS media_movel_7d_temp,
    avg(temp_media) OVER long AS media_movel_30d_temp,
    avg(temp_media) OVER short - avg(temp_media) OVER long AS tendencia_temp,
    sum(chuva_mm) OVER short AS chuva_7d,
    sum(chuva_mm) OVER long AS chuva_30d,
    sum(chuva_mm) OVER (PARTITION BY codigo_ibge, ano, mes) AS chuva_mes_total,
    avg(radiacao_solar_mj_m2) OVER short AS radiacao_7d,
    temp_media - avg(temp_media) OVER long AS anomalia_temp,
    chuva_mm - sum(chuva_mm) OVER long / 30 AS anomalia_chuva
FROM (
    SELECT *, (temp_max_c + temp_min_c) / 2 AS temp_media,
        row_number() OVER (ORDER BY data NULLS FIRST, ingested_at NULLS FIRST, municipio NULLS FIRST,
            uf NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, temp_max_c, temp_min_c,
            precipitacao_total_mm, chuva_mm, radiacao_solar_mj_m2) AS position
    FROM (
        SELECT data, codigo_ibge, municipio, uf, latitude, longitude,
            coalesce(COLUMNS(['temp_max_c', 'temp_min_c', 'precipitacao_total_mm', 'chuva_mm',
                'radiacao_solar_mj_m2']), 0),
            ano, mes, dia, ingested_at
        FROM typed_daily
    )
)
WINDOW short AS (PARTITION BY codigo_ibge ORDER BY position ROWS 6 PRECEDING),
    long AS (PARTITION BY codigo_ibge ORDER BY position ROWS 29 PRECEDING)
