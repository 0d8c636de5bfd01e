-- uses: pending_days
SELECT unnest(['diario', 'horario']) AS grain, data_referencia, codigo_ibge, latitude, longitude
FROM (SELECT *, unnest((SELECT list(data_referencia) FROM pending_days)) AS data_referencia FROM municipios)
