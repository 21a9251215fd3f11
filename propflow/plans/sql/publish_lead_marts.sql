SELECT region, property_type, count(contact_id) AS leads_cnt, count(DISTINCT listing_id) AS listing_cnt FROM joined GROUP BY ALL
