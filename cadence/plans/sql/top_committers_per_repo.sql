WITH commits AS (
  SELECT commit, repo_name, parent, committer.email AS email, committer.time_sec AS time_sec, committer.date AS date,
         committer.tz_offset AS tz_offset, author.time_sec AS author_sec,
         strftime(committer.date AT TIME ZONE 'UTC', '%Y-%m-%d') AS date_commit,
         strftime(committer.date AT TIME ZONE 'UTC', '%Y-%m') AS month
  FROM repo_commits),
per AS (SELECT repo_name, email, count(*) AS rows FROM commits WHERE repo_name IS NOT NULL AND email IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY repo_name ORDER BY rows DESC, email) AS rank FROM per)
SELECT repo_name, CAST(rank AS INTEGER) AS rank, email, rows FROM ranked WHERE rank <= 3
