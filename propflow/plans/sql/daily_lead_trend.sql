SELECT CAST(contact_timestamp AS DATE) AS lead_date, listing_id, count(*) AS leads FROM active GROUP BY ALL
ORDER BY lead_date DESC, listing_id
