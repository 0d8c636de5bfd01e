WITH saved AS (SELECT regexp_replace(arg_max(last_run, run_id), '^\s+|\s+$', '', 'g') AS text
    FROM collector_runs),
marker AS (SELECT if(regexp_full_match(text, '\d{4}-\d\d-\d\d'), try_cast(text AS DATE), NULL) AS day
    FROM saved)
SELECT unnest(generate_series(coalesce(day + 1, DATE '2025-11-13'), DATE '2025-11-13',
    INTERVAL 1 DAY))::DATE AS data_referencia
FROM marker
