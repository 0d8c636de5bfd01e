-- uses: daily_latest
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT codigo_ibge, data, precipitacao_total_mm AS supply, 0.22 * radiacao_solar_mj_m2 AS demand,
        row_number() OVER (PARTITION BY codigo_ibge ORDER BY data) AS step
    FROM daily_latest
    WHERE precipitacao_total_mm >= 0 AND radiacao_solar_mj_m2 >= 0
),
balances AS (
    SELECT codigo_ibge, data, step, 100 + supply - demand AS balance FROM steps WHERE step = 1
    UNION ALL
    SELECT s.codigo_ibge, s.data, s.step, least(greatest(b.balance, 0), 100) + supply - demand
    FROM balances b JOIN steps s ON s.codigo_ibge = b.codigo_ibge AND s.step = b.step + 1
)
SELECT codigo_ibge, data, least(greatest(balance, 0), 100) AS store_mm, greatest(balance - 100,
    0) AS surplus_mm, greatest(-balance, 0) AS deficit_mm
FROM balances
