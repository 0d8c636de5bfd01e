-- uses: daily_latest, nearest_locations
WITH RECURSIVE hot AS MATERIALIZED (SELECT data, codigo_ibge, temp_max_c FROM daily_latest
    WHERE temp_max_c > 35),
links AS MATERIALIZED (
    SELECT a.data, unnest([a.codigo_ibge, b.codigo_ibge]) AS here, unnest([b.codigo_ibge,
        a.codigo_ibge]) AS there
    FROM hot a JOIN nearest_locations USING (codigo_ibge) JOIN hot b ON b.codigo_ibge = neighbour_code
        AND b.data = a.data
),
reached AS (
    SELECT data, codigo_ibge, codigo_ibge AS origin FROM hot
    UNION
    SELECT r.data, there, origin FROM reached r JOIN links l ON l.data = r.data AND here = codigo_ibge
        WHERE origin < there
)
SELECT data, codigo_ibge, region_id, count(*) OVER region AS region_size, max(temp_max_c)
    OVER region AS region_peak_c
FROM hot JOIN (SELECT data, codigo_ibge, min(origin) AS region_id FROM reached GROUP BY ALL) USING (data,
    codigo_ibge)
WINDOW region AS (PARTITION BY data, region_id)
