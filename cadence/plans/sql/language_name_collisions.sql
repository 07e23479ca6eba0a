WITH names AS (
  SELECT DISTINCT l.name AS name FROM repo_languages, unnest(language) AS u(l) WHERE l.name IS NOT NULL)
SELECT lower(regexp_replace(nfc_normalize(name), '^\s+|\s+$', '', 'g')) AS canon, list(name ORDER BY name) AS variants, CAST(count(*) AS INTEGER) AS n_variants
FROM names GROUP BY 1 HAVING count(*) >= 2
