WITH elements AS (
  SELECT repo_name, l.name AS language, l.bytes AS bytes FROM repo_languages, unnest(language) AS u(l)),
sets AS (SELECT DISTINCT repo_name, language FROM elements WHERE language IS NOT NULL)
SELECT a.language AS lang_a, b.language AS lang_b, count(*) AS repos
FROM sets a JOIN sets b ON a.repo_name = b.repo_name AND a.language < b.language GROUP BY 1, 2
