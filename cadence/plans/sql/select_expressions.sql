SELECT repo_name, repo_name || '!' AS tagged, language[1].name AS first_language, CAST(len(language) AS INTEGER) AS n_languages FROM repo_languages
