SELECT min(status) AS status, count(*) AS reorders FROM reorders GROUP BY lower(strip_accents(status))
