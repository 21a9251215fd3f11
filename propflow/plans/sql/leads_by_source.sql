SELECT contact_source, count(*) AS leads_cnt FROM joined GROUP BY contact_source ORDER BY leads_cnt DESC, contact_source
