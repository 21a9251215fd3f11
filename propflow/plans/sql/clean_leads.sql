SELECT contact_id, listing_id, contact_source, contact_timestamp, snapshot_ts, file_name, ingested_at FROM clean_leads
