SELECT a.listing_id FROM history a JOIN history b ON a.listing_id = b.listing_id
 AND a.effective_from < b.effective_from
 AND coalesce(a.effective_to, TIMESTAMP '9999-12-31') > b.effective_from
