-- uses: daily_means
WITH cells AS (
    SELECT data, floor(latitude * 2) / 2 AS cell_lat, floor(longitude * 2) / 2 AS cell_lon,
        count(*) AS location_count, avg(temp_media) AS temp_mean_c,
        avg(precipitacao_total_mm) AS precipitation_mean_mm
    FROM daily_means
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    GROUP BY ALL
)
SELECT a.*, avg(b.temp_mean_c) AS temp_smooth_c
FROM cells a JOIN cells b ON a.data = b.data AND abs(a.cell_lat - b.cell_lat) <= 0.5
    AND abs(a.cell_lon - b.cell_lon) <= 0.5
GROUP BY ALL
