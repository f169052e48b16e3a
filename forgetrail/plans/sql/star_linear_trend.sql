WITH ds AS (
    SELECT CAST(s.stargazers_count AS DOUBLE) AS y, d.average_work_for_company AS w, d.average_followers AS f
    FROM project_stars s JOIN dev_averages d USING (repository_url) WHERE s.stargazers_count > 0
),
pairs AS (
    SELECT 'work_for_company' AS x, w AS xv, y FROM ds WHERE w IS NOT NULL AND y IS NOT NULL
    UNION ALL SELECT 'log_followers', ln(f), y FROM ds WHERE f > 0 AND y IS NOT NULL
),
fit AS (
    SELECT x, count(*) AS n, var_pop(xv) AS vx, regr_slope(y, xv) AS slope, regr_intercept(y, xv) AS intercept, corr(xv, y) * corr(xv, y) AS r2
    FROM pairs GROUP BY x
)
SELECT names.x, CASE WHEN n >= 2 AND vx > 0 THEN slope END AS slope, CASE WHEN n >= 2 AND vx > 0 THEN intercept END AS intercept,
    CASE WHEN n >= 2 AND vx > 0 THEN r2 END AS r2, coalesce(n, 0) AS n
FROM (VALUES ('work_for_company'), ('log_followers')) names(x) LEFT JOIN fit USING (x)
