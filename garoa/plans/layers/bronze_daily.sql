-- Covers the magnitudes that are written without an exponent.
SELECT
    data,
    codigo_ibge::VARCHAR AS codigo_ibge,
    nome AS municipio,
    nome_uf AS uf,
    CASE WHEN isnan(COLUMNS('itude$')) THEN 'NaN' ELSE replace(COLUMNS('itude$')::VARCHAR, 'inf',
        'Infinity') END,
    CASE WHEN isnan(COLUMNS('_(c|mm|kmh|graus|m2)$')) THEN 'NaN'
        ELSE replace(COLUMNS('_(c|mm|kmh|graus|m2)$')::VARCHAR, 'inf', 'Infinity') END,
    codigo_tempo_wmo::VARCHAR AS codigo_tempo_wmo,
    landed_at AS ingested_at
FROM raw_diario
