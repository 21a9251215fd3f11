-- What most reference queries start from: typed and cleaned feeds, the listing history, the lead fact.
WITH loaded_listings AS (
  SELECT listing_id, property_type, city, region,
         CASE WHEN regexp_full_match(price, '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(price AS DECIMAL(38,0)) END AS price,
         CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(replace(created_at, 'T', ' ') AS TIMESTAMP) END AS created_at, CASE WHEN regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END AS updated_at,
         agent_id, ingested_at, file_name, TRY_CAST(NULLIF(regexp_replace(regexp_extract(file_name, '\d{4}_\d{2}_\d{2}_\d{6}'), '^(\d{4})_(\d{2})_(\d{2})_(\d{2})(\d{2})(\d{2})$', '\1-\2-\3 \4:\5:\6'), '') AS TIMESTAMP) AS snapshot_ts
  FROM listing_snapshots
  WHERE NOT (created_at IS NOT NULL AND created_at <> '' AND CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(replace(created_at, 'T', ' ') AS TIMESTAMP) END IS NULL) AND NOT (updated_at IS NOT NULL AND updated_at <> '' AND CASE WHEN regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END IS NULL)
),
clean_listings AS (
  SELECT trim(listing_id, ' ') AS listing_id, lower(trim(property_type, ' ')) AS property_type,
         trim(city, ' ') AS city, upper(trim(region, ' ')) AS region, price,
         trim(agent_id, ' ') AS agent_id, created_at AS source_created_at, updated_at AS source_updated_at,
         snapshot_ts, ingested_at, file_name
  FROM loaded_listings
),
staged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY listing_id, snapshot_ts ORDER BY source_updated_at DESC NULLS LAST, ingested_at DESC NULLS LAST, file_name ASC NULLS LAST, property_type ASC NULLS LAST, city ASC NULLS LAST, region ASC NULLS LAST, price ASC NULLS LAST, agent_id ASC NULLS LAST, source_created_at ASC NULLS LAST) AS rn
    FROM clean_listings WHERE listing_id IS NOT NULL AND snapshot_ts IS NOT NULL) WHERE rn = 1
),
exports AS (
  SELECT snapshot_ts AS t, row_number() OVER (ORDER BY snapshot_ts) AS n FROM (SELECT DISTINCT snapshot_ts FROM staged)
),
numbered AS (
  SELECT s.*, e.n FROM staged s JOIN exports e ON s.snapshot_ts = e.t
),
marked AS (
  SELECT a.*,
    CASE WHEN b.listing_id IS NULL THEN 1
         WHEN coalesce(a.property_type,'') <> coalesce(b.property_type,'') OR coalesce(a.city,'') <> coalesce(b.city,'')
           OR coalesce(a.region,'') <> coalesce(b.region,'') OR coalesce(a.price,-1) <> coalesce(b.price,-1)
           OR coalesce(a.agent_id,'') <> coalesce(b.agent_id,'') THEN 1 ELSE 0 END AS starts,
    CASE WHEN c.listing_id IS NULL THEN 0 ELSE 1 END AS in_next
  FROM numbered a
  LEFT JOIN numbered b ON b.listing_id = a.listing_id AND b.n = a.n - 1
  LEFT JOIN numbered c ON c.listing_id = a.listing_id AND c.n = a.n + 1
),
grouped AS (
  SELECT *, sum(starts) OVER (PARTITION BY listing_id ORDER BY n ROWS UNBOUNDED PRECEDING) AS v FROM marked
),
spans AS (
  SELECT listing_id, v, min(n) AS first_n, max(n) AS last_n FROM grouped GROUP BY listing_id, v
),
history AS (
  SELECT g.listing_id, g.property_type, g.city, g.region, g.price, g.agent_id, g.source_created_at,
         g.source_updated_at, g.snapshot_ts AS effective_from, e.t AS effective_to,
         e.t IS NULL AS is_current,
         (e.t IS NULL OR l.in_next = 1) AS is_active,
         g.snapshot_ts AS batch_ts, g.file_name, g.ingested_at
  FROM spans s
  JOIN grouped g ON g.listing_id = s.listing_id AND g.n = s.first_n
  JOIN grouped l ON l.listing_id = s.listing_id AND l.n = s.last_n
  LEFT JOIN exports e ON e.n = s.last_n + 1
),
current_listings AS (
  SELECT listing_id, property_type, city, region, price, agent_id, source_created_at, source_updated_at,
         effective_from AS active_from, batch_ts AS snapshot_ts
  FROM history WHERE is_current AND is_active
),
clean_leads AS (
  SELECT trim(contact_id, ' ') AS contact_id, trim(listing_id, ' ') AS listing_id,
         lower(trim(contact_source, ' ')) AS contact_source, CASE WHEN regexp_full_match(contact_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(replace(contact_timestamp, 'T', ' ') AS TIMESTAMP) END AS contact_timestamp,
         TRY_CAST(NULLIF(regexp_replace(regexp_extract(file_name, '\d{4}_\d{2}_\d{2}_\d{6}'), '^(\d{4})_(\d{2})_(\d{2})_(\d{2})(\d{2})(\d{2})$', '\1-\2-\3 \4:\5:\6'), '') AS TIMESTAMP) AS snapshot_ts, file_name, ingested_at
  FROM lead_contacts WHERE NOT (contact_timestamp IS NOT NULL AND contact_timestamp <> '' AND CASE WHEN regexp_full_match(contact_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(replace(contact_timestamp, 'T', ' ') AS TIMESTAMP) END IS NULL)
),
valid AS (
  SELECT * FROM clean_leads WHERE contact_id IS NOT NULL AND listing_id IN (SELECT listing_id FROM current_listings)
),
fact AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY snapshot_ts DESC NULLS LAST,
      ingested_at DESC NULLS LAST, contact_timestamp DESC NULLS LAST, contact_source DESC NULLS LAST,
      listing_id DESC NULLS LAST, file_name DESC NULLS LAST) AS rn FROM valid) WHERE rn = 1
),
active AS (
  SELECT * FROM fact WHERE listing_id IN (SELECT listing_id FROM current_listings)
),
joined AS (
  SELECT a.*, c.region, c.property_type FROM active a JOIN current_listings c USING (listing_id)
)
