-- uses: daily_latest
WITH thresholds AS (
    SELECT codigo_ibge, list(temp_max_c ORDER BY temp_max_c)[(9 * count(*) + 9) // 10] AS threshold_c
    FROM daily_latest
    WHERE temp_max_c IS NOT NULL
    GROUP BY codigo_ibge
),
hot AS (
    SELECT *, data - (row_number() OVER (PARTITION BY codigo_ibge ORDER BY data))::INT AS run
    FROM daily_latest JOIN thresholds USING (codigo_ibge)
    WHERE temp_max_c > threshold_c
)
SELECT codigo_ibge, min(data) AS first_day, max(data) AS last_day, count(*)::INT AS day_count, threshold_c,
    max(temp_max_c) AS peak_c, sum(temp_max_c - threshold_c) AS excess_c
FROM hot
GROUP BY codigo_ibge, run, threshold_c
HAVING count(*) >= 3
