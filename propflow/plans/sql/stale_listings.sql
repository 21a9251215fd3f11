SELECT * FROM (
  SELECT c.listing_id, c.region, c.property_type, c.price, l.last_lead_ts,
         date_diff('day', CAST(l.last_lead_ts AS DATE), DATE '2026-05-01') AS days_since_last_lead
  FROM current_listings c LEFT JOIN (SELECT listing_id, max(contact_timestamp) AS last_lead_ts FROM active GROUP BY 1) l USING (listing_id))
WHERE last_lead_ts IS NULL OR days_since_last_lead >= 7
ORDER BY days_since_last_lead DESC NULLS LAST, listing_id
