-- uses: typed_daily, daily_latest
SELECT * FROM daily_latest
JOIN (
    SELECT codigo_ibge, data, min(ingested_at) AS first_ingested_at, count(*) AS rows_received
        FROM typed_daily GROUP BY ALL
) USING (codigo_ibge, data)
