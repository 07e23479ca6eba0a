WITH commits AS (
  SELECT commit, repo_name, parent, committer.email AS email, committer.time_sec AS time_sec, committer.date AS date,
         committer.tz_offset AS tz_offset, author.time_sec AS author_sec,
         strftime(committer.date AT TIME ZONE 'UTC', '%Y-%m-%d') AS date_commit,
         strftime(committer.date AT TIME ZONE 'UTC', '%Y-%m') AS month
  FROM repo_commits),
bridge AS (
  SELECT repo_name, l.name AS language FROM repo_languages, unnest(language) AS u(l)),
tagged AS (
  SELECT c.*, b.language FROM commits c JOIN bridge b USING (repo_name)),
lagged AS (
  SELECT *, lag(time_sec) OVER (PARTITION BY language ORDER BY time_sec NULLS FIRST, date_commit NULLS FIRST) AS prev
  FROM tagged),
g AS (SELECT language, time_sec - prev AS gap FROM lagged WHERE time_sec IS NOT NULL AND prev IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY language ORDER BY gap) AS rn, count(*) OVER (PARTITION BY language) AS n FROM g)
SELECT language, min(gap) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50, min(gap) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90,
       min(gap) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99, count(*) AS n
FROM r GROUP BY 1
