WITH texts AS (SELECT line_no, regexp_replace(line, '^\x{FEFF}|\r$', '', 'g') AS text FROM municipios_csv),
pieces AS (
    SELECT *, regexp_extract_all(text || ';', '("(?:[^"]|"")*"|[^";][^;]*|);', 1) AS parts
    FROM texts
    WHERE trim(text, ' ') <> '' AND text <> 'codigo_ibge;nome;nome_uf;latitude;longitude'
),
judged AS (
    SELECT line_no, [if(starts_with(part, '"'), replace(part[2:-2], '""', '"'),
        part) FOR part IN parts] AS fields, len(parts) = 5 AND array_to_string(parts,
        ';') = text AS well_formed
    FROM pieces
),
reasons AS (
    SELECT *, CASE
        WHEN NOT well_formed THEN 'field_count'
        WHEN NOT regexp_full_match(fields[1], ' *\d{1,18} *') THEN 'bad_code'
        WHEN NOT regexp_full_match(fields[4] || ';' || fields[5], ' *-?\d+(\.\d+)? *; *-?\d+(\.\d+)? *')
            THEN 'bad_coordinates'
        WHEN abs(fields[4]::DOUBLE) > 90 OR abs(fields[5]::DOUBLE) > 180 THEN 'bad_coordinates'
    END AS reject_reason
    FROM judged
)
SELECT line_no, kept[1]::BIGINT AS codigo_ibge, nullif(kept[2], '') AS nome, nullif(kept[3], '') AS nome_uf,
    kept[4]::DOUBLE AS latitude, kept[5]::DOUBLE AS longitude, reject_reason
FROM (SELECT *, if(reject_reason IS NULL, fields, NULL) AS kept FROM reasons)
