-- Catalog rows that are active and not complete; NULL flags match neither.
SELECT * FROM option_catalog WHERE is_active = true AND is_complete = false
