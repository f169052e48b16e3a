WITH x AS (
    SELECT *,
        list_transform([payload_object, payload_ref_type], lambda v: CASE WHEN v IS NULL OR trim(v) = '' OR v = 'nan' THEN NULL ELSE v END) AS object_c,
        list_transform([repository_url, repo_url], lambda v: CASE WHEN v IS NULL OR trim(v) = '' OR v = 'nan' THEN NULL
                 WHEN starts_with(v, 'https://codehub.example/') THEN substr(v, 25)
                 WHEN starts_with(v, 'https://api.codehub.example/repos/') THEN substr(v, 35)
                 WHEN starts_with(v, 'https://api.codehub-dev.example/repos/') THEN substr(v, 39)
                 WHEN starts_with(v, 'https://api.codehub.example/') THEN substr(v, 29)
                 ELSE v END) AS repository_c
    FROM csv_extracts WHERE extract = 'created'
)
SELECT extract, coalesce(try_strptime(regexp_replace(created_at, 'Z$', '+00:00'), ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z']),
             try_strptime(created_at, '%Y/%m/%d %H:%M:%S %z')) AS created_at,
    list_filter(object_c, lambda v: v IS NOT NULL)[1] AS object,
    list_filter(repository_c, lambda v: v IS NOT NULL)[1] AS repository,
    len(list_distinct(list_filter(object_c, lambda v: v IS NOT NULL))) > 1 OR len(list_distinct(list_filter(repository_c, lambda v: v IS NOT NULL))) > 1 AS conflict
FROM x
