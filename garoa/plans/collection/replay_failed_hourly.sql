-- uses: hourly_answer_rows, pending_days
SELECT * EXCLUDE (attempt), if(attempt = 1, 'incremental', 'replay') AS origem
FROM hourly_answer_rows SEMI JOIN pending_days USING (data_referencia)
WHERE attempt <= 5
