SELECT commit, repo_name FROM repo_commits WHERE repo_name IN ('corvalis/kernel', 'Nimbus-Dev/editor', 'tidewater/web-styles', 'CORVALIS/KERNEL')
