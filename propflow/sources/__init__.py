"""Reading the landing area and the feed tables; the versioned table store."""
