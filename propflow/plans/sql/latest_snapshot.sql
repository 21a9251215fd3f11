SELECT * FROM loaded_listings WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM loaded_listings)
