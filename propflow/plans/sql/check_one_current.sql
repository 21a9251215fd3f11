SELECT listing_id, count(*) AS open_versions FROM history WHERE effective_to IS NULL GROUP BY listing_id HAVING count(*) > 1
