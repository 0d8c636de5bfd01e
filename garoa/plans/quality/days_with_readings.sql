-- uses: daily_latest, hourly_latest
SELECT d.*, h.temperatura_c, h.precipitacao_mm, h.velocidade_vento_ms
FROM daily_latest d JOIN hourly_latest h ON d.data = h.data_hora::DATE
    AND d.municipio IS NOT DISTINCT FROM h.municipio AND d.uf IS NOT DISTINCT FROM h.uf
    AND d.latitude IS NOT DISTINCT FROM h.latitude AND d.longitude IS NOT DISTINCT FROM h.longitude
