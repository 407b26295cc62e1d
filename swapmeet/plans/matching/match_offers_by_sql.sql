SELECT * FROM plain_matches
