-- uses: daily_latest
SELECT codigo_ibge, min(data) AS first_day, max(data) AS last_day, count(data) AS days_present,
    max(ingested_at) AS last_ingested_at, ((SELECT max(data)
    FROM daily_latest) - max(data))::INT AS days_behind
FROM municipios LEFT JOIN daily_latest USING (codigo_ibge)
GROUP BY codigo_ibge
