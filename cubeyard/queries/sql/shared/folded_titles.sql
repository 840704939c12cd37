-- The catalog's titles without case and accents.
SELECT table_id, title, lower(strip_accents(title)) AS folded FROM cube_catalog
