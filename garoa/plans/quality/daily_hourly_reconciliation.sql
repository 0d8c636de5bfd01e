-- uses: days_with_readings
SELECT codigo_ibge, data, count(*) AS hour_count,
    round(min(temp_max_c) - max(temperatura_c), 6) AS temp_max_diff,
    round(min(temp_min_c) - min(temperatura_c), 6) AS temp_min_diff,
    round(min(precipitacao_total_mm) - sum(precipitacao_mm), 6) AS precipitation_diff,
    CASE
        WHEN temp_max_diff + temp_min_diff + precipitation_diff IS NULL OR count(temperatura_c
            + precipitacao_mm) < 24 THEN 'incomplete'
        WHEN greatest(abs(temp_max_diff), abs(temp_min_diff), abs(precipitation_diff)) > 1 THEN 'mismatch'
        ELSE 'agree'
    END AS verdict
FROM days_with_readings
GROUP BY codigo_ibge, data
