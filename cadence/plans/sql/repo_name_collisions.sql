WITH names AS (
  SELECT repo_name AS name FROM repo_commits WHERE repo_name IS NOT NULL
  UNION SELECT repo_name FROM repo_languages WHERE repo_name IS NOT NULL)
SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS canon, list(name ORDER BY name) AS variants, CAST(count(*) AS INTEGER) AS n_variants
FROM names GROUP BY 1 HAVING count(*) >= 2
