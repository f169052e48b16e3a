-- uses canon
WITH p AS (
    SELECT actor, (epoch_us(created_at) - epoch_us(lag(created_at) OVER (PARTITION BY actor ORDER BY created_at, event_id))) / 1e6 AS gap
    FROM canon WHERE type = 'PushEvent' AND actor IS NOT NULL AND created_at IS NOT NULL
)
SELECT actor, count(*) AS gaps, avg(gap) AS mean_gap, quantile_cont(gap, 0.5) AS median_gap, CAST(max(gap) AS BIGINT) AS max_gap
FROM p WHERE gap IS NOT NULL GROUP BY actor
