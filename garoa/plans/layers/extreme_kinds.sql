-- Each kind of extreme, its measure's place among the six, and whether the greatest (1) or least (-1) wins.
SELECT * FROM (VALUES
    ('temp_max_maior', 1, 1),
    ('temp_min_menor', 2, -1),
    ('chuva_maior', 3, 1),
    ('vento_maior', 4, 1),
    ('rajada_maior', 5, 1),
    ('radiacao_maior', 6, 1)
) AS kinds (tipo_extremo, slot, direction)
