SELECT repo_name, l.name AS name FROM repo_languages, unnest(language) AS u(l)
WHERE repo_name IN ('corvalis/kernel', 'brightloom/ui-kit', 'ferrous-labs/compiler', 'Nimbus-Dev/editor', 'quarkstack/ml-engine', 'tidewater/web-styles')
