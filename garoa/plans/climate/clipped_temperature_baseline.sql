-- uses: daily_latest
WITH RECURSIVE passes AS (
    SELECT codigo_ibge, mes, count(*) AS total, 0 AS round_count, list(temp_max_c) AS kept
    FROM daily_latest
    WHERE temp_max_c IS NOT NULL
    GROUP BY codigo_ibge, mes
    UNION ALL
    SELECT codigo_ibge, mes, total, round_count + 1, inliers
    FROM (
        SELECT *, [value FOR value IN kept IF abs(value - centre) <= reach] AS inliers
        FROM (SELECT *, list_avg(kept) AS centre, 3 * list_stddev_pop(kept) + 0.000001 AS reach FROM passes)
    )
    WHERE len(inliers) < len(kept)
)
SELECT codigo_ibge, mes, len(kept) AS kept_count, total - len(kept) AS removed_count, round_count,
    list_avg(kept) AS mean_c, list_stddev_pop(kept) AS spread_c
FROM passes
QUALIFY round_count = max(round_count) OVER (PARTITION BY codigo_ibge, mes)
