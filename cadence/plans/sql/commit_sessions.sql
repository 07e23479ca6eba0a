WITH r AS (
  SELECT committer.email AS email, committer.time_sec AS t, repo_name FROM repo_commits
  WHERE committer.email IS NOT NULL AND committer.time_sec IS NOT NULL),
l AS (SELECT *, lag(t) OVER (PARTITION BY email ORDER BY t) AS prev FROM r),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR t - prev > 3600 THEN 1 ELSE 0 END) OVER (PARTITION BY email ORDER BY t) AS sid FROM l)
SELECT email, min(t) AS session_start, max(t) AS session_end, count(*) AS commits, count(DISTINCT repo_name) AS repos
FROM s GROUP BY email, sid
