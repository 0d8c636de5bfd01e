-- Covers the magnitudes that are written without an exponent.
SELECT
    data_hora,
    municipio,
    uf,
    CASE WHEN isnan(COLUMNS('(itude|_c|_relativa|_mm|_ms)$')) THEN 'NaN'
        ELSE replace(COLUMNS('(itude|_c|_relativa|_mm|_ms)$')::VARCHAR, 'inf', 'Infinity') END,
    landed_at AS ingested_at
FROM raw_horario
