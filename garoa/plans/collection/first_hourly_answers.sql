-- uses: good_hourly_attempts
SELECT codigo_ibge, data_referencia, attempt, endpoint, member,
    [i FOR i IN range(json_array_length(member -> 'time')::INT)
        IF endpoint = 'archive' OR starts_with(json_extract_string(member, '$.time[' || i || ']'),
            data_referencia::VARCHAR)] AS positions
FROM good_hourly_attempts
WHERE attempt >= 1
QUALIFY attempt = min(attempt) OVER (PARTITION BY codigo_ibge, data_referencia)
