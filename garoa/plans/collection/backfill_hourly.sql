-- uses: hourly_answer_rows
SELECT * EXCLUDE (attempt)
FROM hourly_answer_rows
WHERE attempt <= 3 AND data_referencia BETWEEN DATE '2025-11-05' AND DATE '2025-11-11'
