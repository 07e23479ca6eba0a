WITH commits AS (
  SELECT committer.email AS email, committer.time_sec AS time_sec,
         strftime(committer.date AT TIME ZONE 'UTC', '%Y-%m-%d') AS date_commit
  FROM repo_commits WHERE committer.email IS NOT NULL),
lagged AS (
  SELECT *, lag(time_sec) OVER (PARTITION BY email ORDER BY time_sec NULLS FIRST, date_commit NULLS FIRST) AS prev
  FROM commits)
SELECT email, date_commit, avg(coalesce(time_sec - prev, 0))::DOUBLE AS avg_time, count(*) AS commits
FROM lagged GROUP BY 1, 2
