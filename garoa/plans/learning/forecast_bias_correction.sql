-- uses: forecast_pairs
SELECT lead_days, train_pairs, count(observed) AS test_pairs, intercept, slope,
    sqrt(avg((forecast - observed) ** 2)) AS rmse_raw, sqrt(avg((intercept
    + slope * forecast - observed) ** 2)) AS rmse_corrected
FROM (
    SELECT lead_days, count(*) AS train_pairs, regr_intercept(observed, forecast) AS intercept,
        regr_slope(observed, forecast) AS slope
    FROM forecast_pairs
    WHERE moment < TIMESTAMP '2025-11-12'
    GROUP BY lead_days
    HAVING count(DISTINCT forecast) >= 2
)
LEFT JOIN (SELECT * FROM forecast_pairs WHERE moment >= TIMESTAMP '2025-11-12') USING (lead_days)
GROUP BY ALL
