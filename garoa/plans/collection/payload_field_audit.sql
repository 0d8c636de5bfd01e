-- uses: parsed_calls
SELECT grain, endpoint, field_name, if(json_type(stated) = 'VARCHAR', stated ->> '$', NULL) AS unit,
    count(*) AS call_count,
    sum(json_array_length(content))::BIGINT AS value_count,
    sum(len([kind FOR kind IN json_type(content, '$[*]') IF kind = 'NULL']))::BIGINT AS null_count,
    min(data_referencia) AS first_day, max(data_referencia) AS last_day
FROM (
    SELECT *, member -> field_name AS content, document -> if(grain = 'diario', 'daily_units',
        'hourly_units') -> field_name AS stated
    FROM (SELECT *, unnest(json_keys(member)) AS field_name FROM parsed_calls)
)
WHERE json_type(content) = 'ARRAY'
GROUP BY ALL
