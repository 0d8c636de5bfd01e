-- uses: parsed_calls
WITH answers AS (
    SELECT * FROM parsed_calls
    WHERE grain = 'horario' AND NOT uneven AND json_type(member -> 'time') = 'ARRAY'
    QUALIFY attempt = min(attempt) OVER (PARTITION BY codigo_ibge, data_referencia, endpoint)
),
temperatures AS (
    SELECT codigo_ibge, data_referencia, endpoint, try_strptime(written, '%Y-%m-%dT%H:%M') AS moment,
        try_cast(value::VARCHAR AS DOUBLE) AS celsius
    FROM (SELECT *, unnest(json_extract_string(member, '$.time[*]')) AS written, unnest(json_extract(member,
        '$.temperature_2m[*]')) AS value FROM answers)
    WHERE regexp_full_match(written, '\d{4}-\d\d-\d\dT\d\d:\d\d') AND moment IS NOT NULL
        AND celsius IS NOT NULL
)
SELECT moment, (moment::DATE - data_referencia)::INT AS lead_days, celsius AS forecast, observed
FROM temperatures
JOIN (SELECT codigo_ibge, moment, avg(celsius) AS observed FROM temperatures WHERE endpoint = 'archive'
    GROUP BY ALL) USING (codigo_ibge, moment)
WHERE endpoint = 'forecast'
