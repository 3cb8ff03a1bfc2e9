-- uses: response_hits
SELECT * EXCLUDE (feed, status, fetched_at, labels)
FROM response_hits
WHERE feed = 'broad' AND hit_pos < 25
