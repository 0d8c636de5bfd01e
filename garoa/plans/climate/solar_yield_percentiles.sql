-- uses: daily_latest
SELECT codigo_ibge, mes, count(*) AS day_count, avg(kwh) AS mean_kwh_m2, quantile_cont(kwh,
    0.1) AS p10_kwh_m2, quantile_cont(kwh, 0.5) AS p50_kwh_m2, quantile_cont(kwh, 0.9) AS p90_kwh_m2
FROM (SELECT codigo_ibge, mes, radiacao_solar_mj_m2 * 0.2778 AS kwh FROM daily_latest
    WHERE radiacao_solar_mj_m2 >= 0)
GROUP BY ALL
