-- uses: daily_latest
WITH spells AS (
    SELECT codigo_ibge, min(data) AS first_day, max(data) AS last_day, count(*)::INT AS length
    FROM (SELECT *, data - (row_number() OVER (PARTITION BY codigo_ibge ORDER BY data))::INT AS run
        FROM daily_latest WHERE chuva_mm <= 0)
    GROUP BY codigo_ibge, run
)
SELECT codigo_ibge, count(length) AS spell_count, coalesce(max(length), 0) AS longest_days,
    first(first_day ORDER BY length DESC, first_day) AS longest_first_day,
    first(last_day ORDER BY length DESC, first_day) AS longest_last_day,
    coalesce(max(length) FILTER (last_day = last_seen), 0) AS current_days
FROM (SELECT codigo_ibge, max(data) AS last_seen FROM daily_latest GROUP BY ALL) LEFT JOIN spells
    USING (codigo_ibge)
GROUP BY codigo_ibge
