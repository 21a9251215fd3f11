SELECT c.listing_id, count(a.contact_id) AS leads_cnt FROM current_listings c LEFT JOIN active a USING (listing_id)
GROUP BY c.listing_id ORDER BY leads_cnt, c.listing_id
