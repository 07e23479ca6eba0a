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
  FROM tagged)
SELECT language, min(time_sec) AS first_sec, max(time_sec) AS last_sec, CAST(sum(coalesce(time_sec - prev, 0)) AS BIGINT) AS gap_sum,
       max(coalesce(time_sec - prev, 0)) AS max_gap, count(*) AS rows
FROM lagged GROUP BY 1
