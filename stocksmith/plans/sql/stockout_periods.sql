WITH se AS (SELECT entry_id, product_id, change_quantity, change_type, CASE WHEN regexp_full_match(trim(entry_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(entry_date), '0000') THEN CAST(try_strptime(trim(entry_date), '%Y-%m-%d') AS DATE) END AS entry_date FROM stock_entries),
last AS (SELECT max(entry_date) AS day FROM se),
moves AS (
  SELECT product_id, entry_date AS day, sum(coalesce(CAST(change_quantity AS BIGINT), 0)) AS net
  FROM se WHERE product_id IS NOT NULL AND entry_date IS NOT NULL GROUP BY ALL
),
followed AS (
  SELECT product_id, CAST(unnest(generate_series(min(day), (SELECT day FROM last), INTERVAL 1 DAY)) AS DATE) AS day
  FROM moves GROUP BY product_id
),
balances AS (
  SELECT product_id, day, sum(coalesce(net, 0)) OVER (PARTITION BY product_id ORDER BY day) AS balance
  FROM followed LEFT JOIN moves USING (product_id, day)
),
dry AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY product_id ORDER BY day) AS INTEGER) AS run
  FROM balances WHERE balance <= 0
)
SELECT product_id, min(day) AS start_date, max(day) AS end_date, CAST(count(*) AS INTEGER) AS days,
       CAST(min(balance) AS BIGINT) AS lowest_balance, max(day) = (SELECT day FROM last) AS ongoing
FROM dry GROUP BY product_id, run
