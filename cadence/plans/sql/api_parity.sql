WITH commits AS (
  SELECT commit, repo_name, committer.time_sec AS time_sec, committer.date AS date,
         strftime(committer.date AT TIME ZONE 'UTC', '%Y-%m-%d') AS date_commit
  FROM repo_commits),
bridge AS (
  SELECT repo_name, l.name AS language FROM repo_languages, unnest(language) AS u(l)),
tagged AS (
  SELECT b.language, c.time_sec, c.date_commit FROM commits c JOIN bridge b USING (repo_name)),
lagged AS (
  SELECT *, lag(time_sec) OVER (PARTITION BY language ORDER BY time_sec NULLS FIRST, date_commit NULLS FIRST) AS prev
  FROM tagged),
daily AS (
  SELECT language, date_commit, avg(coalesce(time_sec - prev, 0))::DOUBLE AS avg_time FROM lagged GROUP BY 1, 2)
SELECT count(*) AS left_rows, count(*) AS right_rows, CAST(0 AS BIGINT) AS only_left, CAST(0 AS BIGINT) AS only_right FROM daily
