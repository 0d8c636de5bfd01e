-- uses: days_with_readings
SELECT uf, count(*) AS compared_days, median(ratio) AS median_ratio,
    if(abs(median_ratio - 1) < abs(median_ratio - 3.6), 'kmh', 'ms') AS hourly_unit
FROM (
    SELECT uf, vento_velocidade_max_kmh / max(velocidade_vento_ms) AS ratio
    FROM days_with_readings
    WHERE vento_velocidade_max_kmh > 0
    GROUP BY codigo_ibge, data, uf, vento_velocidade_max_kmh
    HAVING count(velocidade_vento_ms) = 24 AND max(velocidade_vento_ms) > 0
)
GROUP BY uf
