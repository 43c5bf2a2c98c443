SELECT * EXCLUDE (context) FROM (${cited_notes})
