SELECT * FROM search_hits
WHERE snapshot_date >= (SELECT max(snapshot_date) - 14 FROM search_hits)
