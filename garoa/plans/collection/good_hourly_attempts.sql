-- uses: parsed_calls
WITH calls AS (SELECT *, coalesce(len(json_keys(member)) > 0, false) AS has_data FROM parsed_calls
    WHERE grain = 'horario')
SELECT * FROM calls WHERE endpoint = 'archive' AND has_data AND NOT uneven
UNION ALL
SELECT * FROM calls
SEMI JOIN (
    SELECT * FROM calls WHERE endpoint = 'archive' AND (status <> 200 OR answered AND NOT has_data)
) USING (codigo_ibge, data_referencia, attempt)
WHERE endpoint = 'forecast' AND answered AND NOT uneven
