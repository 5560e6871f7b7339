WITH sold AS (
  SELECT product_id, CASE WHEN regexp_full_match(trim(entry_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(entry_date), '0000') THEN CAST(try_strptime(trim(entry_date), '%Y-%m-%d') AS DATE) END AS day, abs(CAST(change_quantity AS BIGINT)) AS units
  FROM stock_entries WHERE lower(strip_accents(change_type)) = 'sale' AND product_id IS NOT NULL
),
starts AS (
  SELECT *, coalesce(day - lag(day) OVER (PARTITION BY product_id ORDER BY day) > 30, true) AS new FROM sold WHERE day IS NOT NULL
),
periods AS (
  SELECT *, count(*) FILTER (new) OVER (PARTITION BY product_id ORDER BY day) AS period FROM starts
)
SELECT product_id, min(day) AS first_date, max(day) AS last_date, count(*) AS entries, CAST(coalesce(sum(units), 0) AS BIGINT) AS units
FROM periods GROUP BY product_id, period
