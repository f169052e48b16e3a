-- uses canon
WITH page AS (
    SELECT *, split_part(split_part(url, '?', 1), '#', 1) AS plain FROM canon WHERE type <> 'FollowEvent'
),
parts AS (
    SELECT *, string_split(regexp_replace(plain, '^https?://codehub\.example/', ''), '/') AS segment,
        starts_with(plain, 'https://codehub.example/') OR starts_with(plain, 'http://codehub.example/') AS hosted
    FROM page
),
found AS (
    SELECT *, CASE WHEN hosted AND len(segment) >= 2 AND segment[1] <> '' AND segment[2] <> '' THEN segment[1] || '/' || segment[2] END AS from_page
    FROM parts
)
SELECT event_id, type, coalesce(repository, from_page) AS repository, repository IS NULL AND from_page IS NOT NULL AS recovered FROM found
