WITH o AS (
  SELECT file_name, size_bytes, landed_at,
    CASE WHEN starts_with(file_name, 'property_listings_') AND ends_with(file_name, '.csv') THEN 'listings'
         WHEN starts_with(file_name, 'leads_contacts_') AND ends_with(file_name, '.csv') THEN 'leads' END AS feed,
    TRY_CAST(NULLIF(regexp_replace(regexp_extract(file_name, '\d{4}_\d{2}_\d{2}_\d{6}'), '^(\d{4})_(\d{2})_(\d{2})_(\d{2})(\d{2})(\d{2})$', '\1-\2-\3 \4:\5:\6'), '') AS TIMESTAMP) AS batch_ts
  FROM landed_files
)
SELECT a.file_name, a.feed, a.batch_ts, a.size_bytes, a.landed_at,
  (a.feed IS NOT NULL AND a.batch_ts IS NOT NULL) AS loadable,
  CASE WHEN a.feed IS NULL OR a.batch_ts IS NULL THEN NULL
       ELSE EXISTS (SELECT 1 FROM o b WHERE b.feed = a.feed AND b.batch_ts > a.batch_ts AND b.landed_at < a.landed_at) END AS late
FROM o a
