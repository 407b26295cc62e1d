SELECT * EXCLUDE (readable) FROM offer_rows
