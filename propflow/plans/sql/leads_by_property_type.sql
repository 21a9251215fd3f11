SELECT property_type, count(*) AS leads_cnt FROM joined GROUP BY property_type ORDER BY leads_cnt DESC, property_type NULLS LAST
