-- By brute force, for small lists only.
WITH points AS (
    SELECT codigo_ibge, radians(latitude) AS north, radians(longitude) AS east
    FROM municipios
    WHERE isfinite(latitude + longitude) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
pairs AS (
    SELECT a.codigo_ibge, b.codigo_ibge AS neighbour_code,
        2 * 6371 * asin(least(1, sqrt(sin((b.north - a.north) / 2) ** 2
            + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2))) AS distance_km
    FROM points a JOIN points b ON a.codigo_ibge <> b.codigo_ibge
)
SELECT codigo_ibge, (row_number() OVER (PARTITION BY codigo_ibge ORDER BY round(distance_km, 6),
    neighbour_code))::INT AS neighbour_no, neighbour_code, distance_km
FROM pairs
QUALIFY neighbour_no <= 5
