-- uses: daily_means
SELECT codigo_ibge, data, temp_media, normal_days, normal_c, spread_c, temp_media - normal_c AS anomaly_c,
    if(spread_c >= 0.000001, anomaly_c / spread_c, NULL) AS z_score
FROM daily_means
JOIN (
    SELECT codigo_ibge, mes, count(temp_media) AS normal_days, avg(temp_media) AS normal_c,
        stddev_samp(temp_media) AS spread_c
    FROM daily_means
    GROUP BY ALL
) USING (codigo_ibge, mes)
WHERE temp_media IS NOT NULL
