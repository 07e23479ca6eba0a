SELECT repo_name, lower(l.name) AS name FROM repo_languages, unnest(language) AS u(l)
