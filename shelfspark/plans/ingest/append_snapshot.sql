SELECT * FROM search_hits
