WITH co AS (
    SELECT DISTINCT repository.owner AS owner, repository.name AS name, payload.head AS head
    FROM archive_events
    WHERE type = 'PushEvent' AND repository IS NOT NULL AND payload.head IS NOT NULL AND repository.language = 'JavaScript'
),
lat AS (
    SELECT key, arg_max(status, fetched_at) AS status, arg_max(body, fetched_at) AS body FROM api_responses WHERE kind = 'complexity' GROUP BY key
),
j AS (
    SELECT co.owner, co.name, co.head, co.owner || '/' || co.name || '/' AS prefix, CAST(json_extract(lat.body, '$.reports') AS JSON[]) AS reports
    FROM co JOIN lat ON lat.key = co.owner || '/' || co.name || '@' || co.head WHERE lat.status = 200
)
SELECT owner, name, head, coalesce(list_transform(reports, lambda r: {
    'path': CASE WHEN position(prefix IN json_extract_string(r, '$.path')) > 0
                 THEN substr(json_extract_string(r, '$.path'), position(prefix IN json_extract_string(r, '$.path')) + length(prefix))
                 ELSE json_extract_string(r, '$.path') END,
    'sloc': CAST(json_extract(r, '$.aggregate.sloc') AS VARCHAR),
    'cyclomatic': CAST(json_extract(r, '$.aggregate.cyclomatic') AS DOUBLE),
    'cyclomatic_density': CAST(json_extract(r, '$.aggregate.cyclomaticDensity') AS DOUBLE),
    'difficulty': CAST(json_extract(r, '$.aggregate.halstead.difficulty') AS DOUBLE),
    'volume': CAST(json_extract(r, '$.aggregate.halstead.volume') AS DOUBLE),
    'effort': CAST(json_extract(r, '$.aggregate.halstead.effort') AS DOUBLE),
    'bugs': CAST(json_extract(r, '$.aggregate.halstead.bugs') AS DOUBLE),
    'time': CAST(json_extract(r, '$.aggregate.halstead.time') AS DOUBLE),
    'maintainability': CAST(json_extract(r, '$.maintainability') AS DOUBLE)
}), []) AS files
FROM j
