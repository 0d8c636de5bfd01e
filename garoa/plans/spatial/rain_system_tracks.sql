-- uses: daily_latest
WITH RECURSIVE wet AS MATERIALIZED (
    SELECT data, floor(latitude)::INT AS north, floor(longitude)::INT AS east, codigo_ibge,
        precipitacao_total_mm, dense_rank() OVER (ORDER BY data, north, east) AS cell
    FROM daily_latest
    WHERE precipitacao_total_mm > 20 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
cells AS (SELECT DISTINCT cell, data, north, east FROM wet),
links AS MATERIALIZED (
    SELECT a.cell AS here, b.cell AS there
    FROM (SELECT *, unnest([data - 1, data, data + 1]) AS near FROM cells) a
    JOIN cells b ON a.near = b.data AND abs(a.north - b.north) <= 1 AND abs(a.east - b.east) <= 1
),
reached AS (
    SELECT cell, cell AS origin FROM cells
    UNION
    SELECT there, origin FROM reached JOIN links ON here = cell WHERE origin < there
)
SELECT min(data) AS first_day, arg_min(north, cell) AS first_cell_lat, arg_min(east, cell) AS first_cell_lon,
    max(data) AS last_day, count(DISTINCT cell) AS cell_days, count(DISTINCT codigo_ibge) AS location_count,
    max(precipitacao_total_mm) AS peak_mm
FROM wet JOIN (SELECT cell, min(origin) AS system FROM reached GROUP BY cell) USING (cell)
GROUP BY system
