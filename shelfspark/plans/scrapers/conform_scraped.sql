-- uses: read_listings
SELECT * EXCLUDE (record_id, retailer, run_zipcode, hit_pos) FROM read_listings
