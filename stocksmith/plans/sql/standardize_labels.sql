WITH stored AS (
  SELECT 'products' AS table_name, 'category' AS column_name, category AS stored_value FROM products
  UNION ALL SELECT 'reorders', 'status', status FROM reorders
  UNION ALL SELECT 'stock_entries', 'change_type', change_type FROM stock_entries
),
spelt AS (
  SELECT *, trim(stored_value, ' ') AS spelling, lower(strip_accents(trim(stored_value, ' '))) AS grp
  FROM stored WHERE stored_value IS NOT NULL
),
ranked AS (
  SELECT table_name, grp, spelling, row_number() OVER (PARTITION BY table_name, grp ORDER BY count(*) DESC, spelling) AS place
  FROM spelt GROUP BY table_name, grp, spelling
),
words(table_name, word) AS (
  VALUES ('reorders', 'Pending'), ('reorders', 'Ordered'), ('reorders', 'Received'), ('stock_entries', 'Sale'), ('stock_entries', 'Restock')
)
SELECT s.table_name, s.column_name, s.stored_value, coalesce(w.word, r.spelling) AS label, count(*) AS rows
FROM spelt s
JOIN ranked r ON r.table_name = s.table_name AND r.grp = s.grp AND r.place = 1
LEFT JOIN words w ON w.table_name = s.table_name AND lower(w.word) = s.grp
WHERE s.stored_value <> coalesce(w.word, r.spelling)
GROUP BY ALL
