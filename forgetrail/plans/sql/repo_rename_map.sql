-- uses canon
WITH k AS (SELECT DISTINCT repository FROM canon WHERE repository IS NOT NULL),
r AS (SELECT key, arg_max(status, fetched_at) AS status, arg_max(body, fetched_at) AS body FROM api_responses WHERE kind = 'redirect' GROUP BY key),
j AS (
    SELECT k.repository, r.status,
        CASE WHEN r.status = 200 THEN coalesce(nullif(regexp_extract(r.body, '([^/]+/[^/]+)/*$', 1), ''), k.repository) ELSE k.repository END AS current_name
    FROM k LEFT JOIN r ON r.key = k.repository
)
SELECT repository, current_name, coalesce(status = 200 AND current_name <> repository, false) AS is_redirected FROM j
