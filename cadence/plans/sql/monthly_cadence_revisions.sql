WITH bridge AS (SELECT repo_name, l.name AS language FROM repo_languages, unnest(language) AS u(l)),
tagged AS (
  SELECT language, committer.time_sec AS t, (committer.date AT TIME ZONE 'UTC')::DATE AS day, fetched_at AT TIME ZONE 'UTC' AS fetched
  FROM repo_commits JOIN bridge USING (repo_name)
),
views AS (
  SELECT DISTINCT date_trunc('month', day) AS view, date_trunc('month', day) + INTERVAL 1 MONTH AS until FROM tagged WHERE day IS NOT NULL
  UNION ALL SELECT NULL, TIMESTAMP '9999-01-01'
),
gaps AS (
  SELECT view, language, date_trunc('month', day) AS m,
         coalesce(t - lag(t) OVER (PARTITION BY view, language ORDER BY t NULLS FIRST, day NULLS FIRST), 0) AS gap
  FROM tagged JOIN views ON fetched < until
)
SELECT language, strftime(m, '%Y-%m') AS month, avg(gap) FILTER (WHERE view = m) AS first_avg, avg(gap) FILTER (WHERE view IS NULL) AS final_avg,
       count(*) FILTER (WHERE view = m) AS first_rows, count(*) FILTER (WHERE view IS NULL) AS final_rows
FROM gaps WHERE m IS NOT NULL GROUP BY language, m
