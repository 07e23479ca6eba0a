WITH known AS (SELECT repo_name, bool_or(coalesce(len(language), 0) > 0) AS has FROM repo_languages GROUP BY 1)
SELECT c.commit, c.repo_name,
       CASE WHEN c.repo_name IS NULL THEN 'null_repo' WHEN k.repo_name IS NULL THEN 'no_language_row' ELSE 'no_languages' END AS reason
FROM repo_commits c LEFT JOIN known k ON c.repo_name = k.repo_name
WHERE c.repo_name IS NULL OR k.repo_name IS NULL OR NOT k.has
