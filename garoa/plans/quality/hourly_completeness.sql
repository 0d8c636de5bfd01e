-- uses: hourly_latest
WITH clock AS (
    SELECT municipio, uf, latitude, longitude, unnest(range(min(data_hora)::DATE, max(data_hora)::DATE + 1,
        INTERVAL 1 HOUR)) AS data_hora
    FROM hourly_latest
    GROUP BY municipio, uf, latitude, longitude
),
hours AS (
    SELECT c.*, h.data_hora IS NOT NULL AS present, list_count([temperatura_c, umidade_relativa,
        precipitacao_mm, velocidade_vento_ms]) = 4 AS complete
    FROM clock c LEFT JOIN hourly_latest h ON c.data_hora = h.data_hora
        AND c.municipio IS NOT DISTINCT FROM h.municipio AND c.uf IS NOT DISTINCT FROM h.uf
        AND c.latitude IS NOT DISTINCT FROM h.latitude AND c.longitude IS NOT DISTINCT FROM h.longitude
)
SELECT municipio, uf, latitude, longitude, data_hora::DATE AS data, count_if(present)::INT AS hours_present,
    count_if(complete)::INT AS hours_complete, max(hole)::INT AS longest_hole
FROM (
    SELECT *, hour(data_hora) - max(if(complete, hour(data_hora), -1)) OVER (PARTITION BY municipio, uf,
        latitude, longitude, data_hora::DATE ORDER BY data_hora) AS hole
    FROM hours
)
GROUP BY ALL
