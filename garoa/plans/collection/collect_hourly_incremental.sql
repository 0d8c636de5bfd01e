-- uses: hourly_answer_rows, pending_days
SELECT * EXCLUDE (attempt)
FROM hourly_answer_rows SEMI JOIN pending_days USING (data_referencia)
WHERE attempt = 1
