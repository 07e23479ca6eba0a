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
per AS (SELECT language, date_commit, count(*) AS rows FROM tagged WHERE language IS NOT NULL AND date_commit IS NOT NULL GROUP BY 1, 2)
SELECT language, date_commit, rows, CAST(sum(rows) OVER (PARTITION BY language ORDER BY date_commit) AS BIGINT) AS running_rows FROM per
