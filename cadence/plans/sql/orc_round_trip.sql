SELECT repo_name, l.name AS language, l.bytes AS bytes FROM repo_languages, unnest(language) AS u(l)
