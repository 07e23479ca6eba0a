WITH commits AS (
  SELECT commit, repo_name, committer.time_sec AS time_sec, committer.date AS date,
         strftime(committer.date AT TIME ZONE 'UTC', '%Y-%m-%d') AS date_commit
  FROM repo_commits),
bridge AS (
  SELECT repo_name, l.name AS language FROM repo_languages, unnest(language) AS u(l))
SELECT b.language, count(*) AS n FROM commits c JOIN bridge b USING (repo_name) GROUP BY 1
