SELECT * FROM enriched_matches
