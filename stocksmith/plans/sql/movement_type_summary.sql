SELECT min(change_type) AS change_type, count(*) AS movements,
       CAST(coalesce(sum(CASE WHEN change_quantity > 0 THEN change_quantity END), 0) AS BIGINT) AS units_in,
       CAST(coalesce(sum(CASE WHEN change_quantity < 0 THEN -change_quantity END), 0) AS BIGINT) AS units_out
FROM stock_entries GROUP BY lower(strip_accents(change_type))
