SELECT DISTINCT contact_id, listing_id, contact_source, contact_timestamp, snapshot_ts, file_name, ingested_at, 'LISTING_NOT_FOUND' AS quarantine_reason FROM clean_leads
WHERE listing_id IS NULL OR listing_id NOT IN (SELECT listing_id FROM current_listings)
