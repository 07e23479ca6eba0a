WITH bridge AS (
  SELECT repo_name, l.name AS language FROM repo_languages, unnest(language) AS u(l))
SELECT b.language, strftime(c.committer.date AT TIME ZONE 'UTC', '%Y-%m-%d') AS date_commit, count(*) AS rows
FROM repo_commits c JOIN bridge b USING (repo_name)
GROUP BY 1, 2
