-- uses: typed_hourly
SELECT DISTINCT * EXCLUDE (ano, mes, dia, ingested_at) FROM typed_hourly WHERE data_hora IS NOT NULL
