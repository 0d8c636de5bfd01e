-- uses: hourly_latest
SELECT * EXCLUDE (counts), if(list_max(counts) > 0, ['frio', 'agradavel', 'quente',
    'muito_quente'][list_position(counts, list_max(counts))], NULL) AS usual_class
FROM (
    SELECT municipio, uf, latitude, longitude, ano, mes,
        ['madrugada', 'manha', 'tarde', 'noite'][1 + (hour(data_hora) >= 5)::INT
            + (hour(data_hora) >= 12)::INT + (hour(data_hora) >= 18)::INT] AS periodo_dia,
        count(*) AS hour_count, avg(temperatura_c) AS temp_mean_c, avg(umidade_relativa) AS humidity_mean,
        avg((precipitacao_mm > 0)::INT) AS wet_share,
        [count_if(temperatura_c < 15), count_if(temperatura_c BETWEEN 15 AND 25), count_if(temperatura_c > 25
            AND temperatura_c <= 32), count_if(temperatura_c > 32)] AS counts
    FROM hourly_latest
    GROUP BY ALL
)
