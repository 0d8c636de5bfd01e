-- uses: typed_daily, typed_hourly
SELECT coalesce(d.municipio, h.municipio) AS municipio, coalesce(d.uf, h.uf) AS uf, coalesce(d.latitude,
    h.latitude) AS latitude, coalesce(d.longitude, h.longitude) AS longitude, coalesce(d.data,
    h.data) AS data, daily_landed_at, hourly_landed_at,
    CASE
        WHEN h.data IS NULL THEN 'daily_only'
        WHEN d.data IS NULL THEN 'hourly_only'
        WHEN abs(epoch_us(daily_landed_at) - epoch_us(hourly_landed_at)) <= 86400000000 THEN 'together'
        ELSE 'apart'
    END AS pairing
FROM (SELECT municipio, uf, latitude, longitude, data, min(ingested_at) AS daily_landed_at FROM typed_daily
    WHERE data IS NOT NULL GROUP BY ALL) d
FULL JOIN (SELECT municipio, uf, latitude, longitude, data_hora::DATE AS data,
    min(ingested_at) AS hourly_landed_at FROM typed_hourly WHERE data_hora IS NOT NULL GROUP BY ALL) h
ON d.data = h.data AND d.municipio IS NOT DISTINCT FROM h.municipio AND d.uf IS NOT DISTINCT FROM h.uf
    AND d.latitude IS NOT DISTINCT FROM h.latitude AND d.longitude IS NOT DISTINCT FROM h.longitude
