SELECT *, TRY_CAST(NULLIF(regexp_replace(regexp_extract(file_name, '\d{4}_\d{2}_\d{2}_\d{6}'), '^(\d{4})_(\d{2})_(\d{2})_(\d{2})(\d{2})(\d{2})$', '\1-\2-\3 \4:\5:\6'), '') AS TIMESTAMP) AS snapshot_ts FROM lead_contacts
