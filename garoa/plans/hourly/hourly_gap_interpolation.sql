-- uses: hourly_latest
WITH known AS (SELECT * FROM hourly_latest WHERE temperatura_c IS NOT NULL),
clock AS (
    SELECT municipio, uf, latitude, longitude, unnest(generate_series(min(data_hora), max(data_hora),
        INTERVAL 1 HOUR)) AS data_hora
    FROM known
    GROUP BY municipio, uf, latitude, longitude
),
hours AS (
    SELECT c.*, k.temperatura_c AS value, epoch(k.data_hora) / 3600 AS known_at
    FROM clock c LEFT JOIN known k ON c.data_hora = k.data_hora
        AND c.municipio IS NOT DISTINCT FROM k.municipio AND c.uf IS NOT DISTINCT FROM k.uf
        AND c.latitude IS NOT DISTINCT FROM k.latitude AND c.longitude IS NOT DISTINCT FROM k.longitude
),
bracketed AS (
    SELECT *, max(known_at) OVER behind AS t0, min(known_at) OVER ahead AS t1, last_value(value IGNORE NULLS)
        OVER behind AS v0, last_value(value IGNORE NULLS) OVER ahead AS v1
    FROM hours
    WINDOW behind AS (PARTITION BY municipio, uf, latitude, longitude ORDER BY data_hora),
        ahead AS (PARTITION BY municipio, uf, latitude, longitude ORDER BY data_hora DESC)
)
SELECT municipio, uf, latitude, longitude, data_hora,
    coalesce(value, if(t1 - t0 <= 6, v0 + (v1 - v0) * (epoch(data_hora) / 3600 - t0) / (t1 - t0),
        NULL)) AS temperatura_c,
    CASE WHEN value IS NOT NULL THEN 'observed' WHEN t1 - t0 <= 6 THEN 'interpolated'
        ELSE 'missing' END AS fill_kind
FROM bracketed
