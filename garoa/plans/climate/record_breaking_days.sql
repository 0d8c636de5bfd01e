-- uses: daily_contenders
WITH records AS (
    SELECT *, count(*) OVER earlier AS history
    FROM daily_contenders
    WINDOW earlier AS (PARTITION BY codigo_ibge, tipo_extremo ORDER BY data ROWS BETWEEN UNBOUNDED PRECEDING
        AND 1 PRECEDING)
    QUALIFY coalesce(score > max(score) OVER earlier, true)
)
SELECT codigo_ibge, data, tipo_extremo, valor, lag(valor) OVER series AS previous_value, lag(data)
    OVER series AS previous_day
FROM records
WINDOW series AS (PARTITION BY codigo_ibge, tipo_extremo ORDER BY data)
QUALIFY history >= 30
