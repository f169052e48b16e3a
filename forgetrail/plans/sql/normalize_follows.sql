WITH x AS (
    SELECT *,
        list_transform([actor, actor_login, actor_attributes_login], lambda v:
            CASE WHEN v IS NULL OR trim(v) = '' OR v = 'nan' THEN NULL
                 WHEN starts_with(v, '{') THEN nullif(nullif(trim(json_extract_string(v, '$.login')), ''), 'nan')
                 ELSE v END) AS u,
        list_transform([target_login, payload_target_login], lambda v:
            CASE WHEN v IS NULL OR trim(v) = '' OR v = 'nan' THEN NULL
                 WHEN starts_with(v, '{') THEN nullif(nullif(trim(json_extract_string(v, '$.login')), ''), 'nan')
                 ELSE v END) AS t,
        list_transform([target_followers, payload_target_followers], lambda v:
            CASE WHEN TRY_CAST(v AS DOUBLE) = floor(TRY_CAST(v AS DOUBLE)) AND trim(v) <> 'nan' THEN CAST(TRY_CAST(v AS DOUBLE) AS BIGINT) END) AS f,
        list_transform([target_repos, payload_target_repos], lambda v:
            CASE WHEN TRY_CAST(v AS DOUBLE) = floor(TRY_CAST(v AS DOUBLE)) AND trim(v) <> 'nan' THEN CAST(TRY_CAST(v AS DOUBLE) AS BIGINT) END) AS p
    FROM csv_extracts WHERE extract = 'follows'
)
SELECT extract,
    coalesce(try_strptime(regexp_replace(created_at, 'Z$', '+00:00'), ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z']),
             try_strptime(created_at, '%Y/%m/%d %H:%M:%S %z')) AS created_at,
    list_filter(u, lambda v: v IS NOT NULL)[1] AS username,
    list_filter(t, lambda v: v IS NOT NULL)[1] AS target,
    list_filter(f, lambda v: v IS NOT NULL)[1] AS target_followers,
    list_filter(p, lambda v: v IS NOT NULL)[1] AS target_repos,
    len(list_distinct(list_filter(u, lambda v: v IS NOT NULL))) > 1 OR len(list_distinct(list_filter(t, lambda v: v IS NOT NULL))) > 1
        OR len(list_distinct(list_filter(f, lambda v: v IS NOT NULL))) > 1 OR len(list_distinct(list_filter(p, lambda v: v IS NOT NULL))) > 1 AS conflict
FROM x
