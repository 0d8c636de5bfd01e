-- uses: forecast_pairs
SELECT lead_days, count(*) AS pair_count, avg(forecast - observed) AS bias,
    avg(abs(forecast - observed)) AS mae, sqrt(avg((forecast - observed) ** 2)) AS rmse
FROM forecast_pairs
GROUP BY lead_days
