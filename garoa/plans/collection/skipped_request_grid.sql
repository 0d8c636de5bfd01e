WITH markers AS (
    SELECT run_id, modo, try_cast(regexp_extract(last_run, '^\s*(\d{4}-\d\d-\d\d)\s*$', 1) AS DATE) AS saved
    FROM collector_runs
    WHERE last_run IS NOT NULL
),
passed AS (
    SELECT modo, unnest(generate_series(start, saved, INTERVAL 1 DAY))::DATE AS data_referencia
    FROM (SELECT *, coalesce(lag(saved) OVER (ORDER BY run_id) + 1, saved) AS start FROM markers)
),
skipped AS (
    SELECT unnest(['diario', 'horario']) AS grain, data_referencia FROM passed
    EXCEPT
    SELECT unnest(if(modo = 'ambos', ['diario', 'horario'], [modo])), data_referencia FROM passed
)
SELECT unnest((SELECT list(skipped) FROM skipped), recursive := true), codigo_ibge, latitude, longitude
FROM municipios
