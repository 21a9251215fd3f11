SELECT region, count(contact_id) AS leads_cnt FROM joined GROUP BY region
