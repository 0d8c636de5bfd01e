-- uses: daily_latest, nearest_locations
WITH known AS (
    SELECT codigo_ibge, data, measure_name, value
    FROM daily_latest UNPIVOT (value FOR measure_name IN (temp_max_c, temp_min_c, precipitacao_total_mm))
),
calendar AS (
    SELECT codigo_ibge, unnest(generate_series(min(data), max(data), INTERVAL 1 DAY))::DATE AS data
    FROM daily_latest
    GROUP BY codigo_ibge
),
holes AS (
    SELECT * FROM (SELECT *, unnest(['temp_max_c', 'temp_min_c', 'precipitacao_total_mm']) AS measure_name
        FROM calendar)
    ANTI JOIN known USING (codigo_ibge, data, measure_name)
)
SELECT h.codigo_ibge, h.data, h.measure_name, count(value)::INT AS donor_count,
    sum(value / greatest(distance_km, 1) ** 2) / sum(1 / greatest(distance_km, 1) ** 2)
        FILTER (value IS NOT NULL) AS estimate
FROM holes h
JOIN nearest_locations USING (codigo_ibge)
LEFT JOIN known k ON k.codigo_ibge = neighbour_code AND k.data = h.data AND k.measure_name = h.measure_name
GROUP BY ALL
