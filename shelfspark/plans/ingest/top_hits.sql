-- uses: broad_hits
SELECT response_id, hit_pos, search_term, product_id FROM broad_hits
