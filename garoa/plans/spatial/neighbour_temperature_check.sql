-- uses: daily_latest, nearest_locations
SELECT own.codigo_ibge, own.data, own.temp_max_c, count(*)::INT AS neighbour_count,
    median(other.temp_max_c) AS neighbour_median_c, round(own.temp_max_c - neighbour_median_c,
    6) AS departure_c, abs(departure_c) > 8 AS suspect
FROM daily_latest own
JOIN nearest_locations USING (codigo_ibge)
JOIN daily_latest other ON other.codigo_ibge = neighbour_code AND other.data = own.data
WHERE own.temp_max_c IS NOT NULL AND other.temp_max_c IS NOT NULL
GROUP BY own.codigo_ibge, own.data, own.temp_max_c
HAVING count(*) >= 3
