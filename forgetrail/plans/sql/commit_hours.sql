-- uses canon
WITH pushers AS (SELECT DISTINCT actor AS login FROM canon WHERE type = 'PushEvent' AND actor IS NOT NULL),
latest AS (
    SELECT key, arg_max(status, fetched_at) AS status, arg_max(body, fetched_at) AS body FROM api_responses WHERE kind = 'profile' GROUP BY key
),
p AS (
    SELECT key AS login, json_extract_string(body, '$.timezone') AS timezone,
        list_filter(CAST(json_extract(body, '$.usage.events') AS STRUCT(type VARCHAR, day BIGINT[])[]), lambda e: e.type = 'PushEvent') AS entries
    FROM latest WHERE status = 200
)
SELECT login, CASE WHEN len(entries[-1].day) > 0 THEN CAST(list_position(entries[-1].day, list_max(entries[-1].day)) - 1 AS INTEGER) END AS peak_hour, timezone
FROM pushers JOIN p USING (login) WHERE len(entries) > 0
