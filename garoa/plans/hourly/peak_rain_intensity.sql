-- uses: hourly_latest
WITH totals AS (
    SELECT municipio, uf, latitude, longitude, data_hora, [
        sum(precipitacao_mm) OVER (place RANGE INTERVAL 0 HOUR PRECEDING),
        sum(precipitacao_mm) OVER (place RANGE INTERVAL 2 HOUR PRECEDING),
        sum(precipitacao_mm) OVER (place RANGE INTERVAL 5 HOUR PRECEDING),
        sum(precipitacao_mm) OVER (place RANGE INTERVAL 23 HOUR PRECEDING)
    ] AS totals
    FROM hourly_latest
    WHERE precipitacao_mm IS NOT NULL
    WINDOW place AS (PARTITION BY municipio, uf, latitude, longitude ORDER BY data_hora)
)
SELECT municipio, uf, latitude, longitude, duration_h, peak_mm, data_hora AS last_hour
FROM (SELECT *, unnest([1, 3, 6, 24]) AS duration_h, round(unnest(totals), 6) AS peak_mm FROM totals)
QUALIFY row_number() OVER (PARTITION BY municipio, uf, latitude, longitude, duration_h ORDER BY peak_mm DESC,
    data_hora) = 1
