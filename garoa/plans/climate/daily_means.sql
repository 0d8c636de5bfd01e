-- uses: daily_latest
SELECT *, (temp_max_c + temp_min_c) / 2 AS temp_media FROM daily_latest
