-- uses: location_list_load
SELECT codigo_ibge, unnest(coalesce(revised, stored)),
    CASE WHEN stored IS NULL THEN 'inserted' WHEN revised IS NULL THEN 'kept'
        WHEN stored IS DISTINCT FROM revised THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM (SELECT codigo_ibge, struct_pack(nome, nome_uf, latitude, longitude) AS stored FROM municipios)
FULL JOIN (
    SELECT codigo_ibge, arg_max(struct_pack(nome, nome_uf, latitude, longitude), line_no) AS revised
    FROM location_list_load
    WHERE reject_reason IS NULL
    GROUP BY ALL
) USING (codigo_ibge)
