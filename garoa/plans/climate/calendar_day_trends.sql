-- uses: daily_means
SELECT codigo_ibge, data, temp_media,
    avg(temp_media) OVER short AS temp_mean_7d,
    avg(temp_media) OVER long AS temp_mean_30d,
    count(temp_media) OVER long AS temp_days_30d,
    temp_mean_7d - temp_mean_30d AS temp_trend,
    temp_media - temp_mean_30d AS temp_anomaly,
    sum(chuva_mm) OVER short AS rain_7d,
    sum(chuva_mm) OVER long AS rain_30d,
    sum(chuva_mm) OVER (PARTITION BY codigo_ibge, ano, mes ORDER BY data) AS rain_month_to_date
FROM daily_means
WINDOW short AS (PARTITION BY codigo_ibge ORDER BY data RANGE INTERVAL 6 DAY PRECEDING),
    long AS (PARTITION BY codigo_ibge ORDER BY data RANGE INTERVAL 29 DAY PRECEDING)
