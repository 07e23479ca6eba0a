WITH commits AS (
  SELECT repo_name, committer.time_sec AS time_sec,
         strftime(committer.date AT TIME ZONE 'UTC', '%Y-%m-%d') AS date_commit
  FROM repo_commits),
bridge AS (
  SELECT repo_name, l.name AS language FROM repo_languages, unnest(language) AS u(l)),
tagged AS (
  SELECT b.language, c.time_sec, c.date_commit FROM commits c JOIN bridge b USING (repo_name)),
lagged AS (
  SELECT *, lag(time_sec) OVER (PARTITION BY language ORDER BY time_sec NULLS FIRST, date_commit NULLS FIRST) AS prev
  FROM tagged)
SELECT language, time_sec - prev AS gap FROM lagged WHERE time_sec IS NOT NULL AND prev IS NOT NULL
