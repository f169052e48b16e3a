-- uses canon
WITH reg AS (
    SELECT repository, max(CASE WHEN type = 'CreateEvent' AND object = 'repository' THEN created_at END) AS c
    FROM canon WHERE type IN ('CreateEvent', 'PushEvent', 'PullRequestEvent') AND repository IS NOT NULL GROUP BY repository
),
fc AS (
    SELECT repository, actor, min(created_at) AS f FROM canon
    WHERE type IN ('PushEvent', 'PullRequestEvent') AND repository IS NOT NULL AND actor IS NOT NULL AND created_at IS NOT NULL
    GROUP BY repository, actor
),
b AS (
    SELECT reg.repository, reg.c, CASE
        WHEN fc.f IS NULL OR fc.f < reg.c THEN NULL
        WHEN (epoch_us(fc.f) - epoch_us(reg.c)) // 86400000000 <= 1 THEN 'd1'
        WHEN (epoch_us(fc.f) - epoch_us(reg.c)) // 86400000000 <= 2 THEN 'd2'
        WHEN (epoch_us(fc.f) - epoch_us(reg.c)) // 86400000000 <= 3 THEN 'd3'
        WHEN (epoch_us(fc.f) - epoch_us(reg.c)) // 86400000000 <= 7 THEN 'w1'
        WHEN (epoch_us(fc.f) - epoch_us(reg.c)) // 86400000000 <= 14 THEN 'w2'
        WHEN fc.f < reg.c + INTERVAL 2 MONTH THEN 'm1'
        WHEN fc.f < reg.c + INTERVAL 4 MONTH THEN 'm3'
        WHEN fc.f < reg.c + INTERVAL 7 MONTH THEN 'm6'
        WHEN fc.f < reg.c + INTERVAL 9 MONTH THEN 'm8'
        WHEN fc.f < reg.c + INTERVAL 13 MONTH THEN 'm12'
    END AS bucket
    FROM reg LEFT JOIN fc USING (repository) WHERE reg.c IS NOT NULL
)
SELECT repository, c AS created_at,
    count(*) FILTER (WHERE bucket = 'd1') AS dev_1_day, count(*) FILTER (WHERE bucket = 'd2') AS dev_2_day,
    count(*) FILTER (WHERE bucket = 'd3') AS dev_3_day, count(*) FILTER (WHERE bucket = 'w1') AS dev_1_week,
    count(*) FILTER (WHERE bucket = 'w2') AS dev_2_week, count(*) FILTER (WHERE bucket = 'm1') AS dev_1_month,
    count(*) FILTER (WHERE bucket = 'm3') AS dev_3_month, count(*) FILTER (WHERE bucket = 'm6') AS dev_6_month,
    count(*) FILTER (WHERE bucket = 'm8') AS dev_8_month, count(*) FILTER (WHERE bucket = 'm12') AS dev_12_month
FROM b GROUP BY repository, c
