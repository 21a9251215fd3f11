SELECT c.listing_id, c.property_type, c.region,
       date_diff('day', CAST(c.source_created_at AS DATE), DATE '2026-05-01') AS days_live,
       date_diff('hour', date_trunc('hour', c.source_created_at), date_trunc('hour', f.first_ts)) AS diff_hours_listed_to_lead
FROM current_listings c LEFT JOIN (SELECT listing_id, min(contact_timestamp) AS first_ts FROM active GROUP BY 1) f USING (listing_id)
