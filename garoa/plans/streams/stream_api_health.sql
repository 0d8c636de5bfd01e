SELECT to_timestamp(floor(epoch(requested_at) / 600) * 600) AS window_start, grain, endpoint,
    count(*) AS call_count,
    count(*) FILTER (attempt > 1) AS retry_count,
    count(*) FILTER (status IS NULL) AS unanswered_count,
    count(*) FILTER (status = 429) AS throttled_count,
    count(*) FILTER (status NOT IN (200, 429)) AS error_count,
    avg(elapsed_ms) FILTER (status IS NOT NULL) AS elapsed_mean_ms,
    max(elapsed_ms) FILTER (status IS NOT NULL) AS elapsed_max_ms
FROM (SELECT DISTINCT * FROM api_calls)
GROUP BY ALL
