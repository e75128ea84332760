-- Who has access to which product or variation now, through how many paid orders, and since when.
WITH emails AS (
  SELECT post_id AS order_id, lower(trim(meta_value)) AS email_key FROM (
    SELECT m.post_id, m.meta_value, row_number() OVER (PARTITION BY m.post_id ORDER BY m.meta_id) AS rn
    FROM postmeta m JOIN posts p ON p.id = m.post_id AND p.post_type = 'shop_order' WHERE m.meta_key = '_billing_email'
  ) WHERE rn = 1 AND coalesce(lower(trim(meta_value)), '') <> ''
),
ids AS (
  SELECT order_item_id, meta_key, nullif(try_cast(trim(arg_min(coalesce(meta_value, ''), meta_id)) AS BIGINT), 0) AS entity_id
  FROM order_itemmeta WHERE meta_key IN ('_product_id', '_variation_id') GROUP BY ALL
),
contents AS (
  SELECT DISTINCT i.order_id, CASE ids.meta_key WHEN '_product_id' THEN 'product' ELSE 'variation' END AS kind, ids.entity_id
  FROM order_items i JOIN ids USING (order_item_id) WHERE i.order_item_type = 'line_item' AND ids.entity_id IS NOT NULL
),
events AS (SELECT DISTINCT event_id, ts, order_id, new_status AS status FROM status_events),
steps AS (
  SELECT order_id, ts, event_id, status FROM events
  UNION ALL
  SELECT s.order_id, s.since, -1, s.status FROM order_starts s
  WHERE s.since < coalesce((SELECT min(ts) FROM events e WHERE e.order_id = s.order_id), TIMESTAMP '9999-12-30')
),
periods AS (
  SELECT order_id, status, ts AS begins,
         coalesce(lead(ts) OVER (PARTITION BY order_id ORDER BY ts, event_id), TIMESTAMP '9999-12-30') AS ends FROM steps
),
given AS (
  SELECT e.email_key, c.kind, c.entity_id, p.order_id, p.begins, p.ends FROM periods p
  JOIN emails e USING (order_id) JOIN contents c USING (order_id) WHERE p.status IN ('processing', 'completed') AND p.begins < p.ends
),
marked AS (
  SELECT *, max(ends) OVER (PARTITION BY email_key, kind, entity_id ORDER BY begins, ends ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM given
),
islands AS (
  SELECT *, sum(CASE WHEN reach >= begins THEN 0 ELSE 1 END) OVER (PARTITION BY email_key, kind, entity_id ORDER BY begins, ends ROWS UNBOUNDED PRECEDING) AS island
  FROM marked
)
SELECT email_key, kind, entity_id, count(DISTINCT CASE WHEN ends = TIMESTAMP '9999-12-30' THEN order_id END) AS orders, min(begins) AS since
FROM islands GROUP BY email_key, kind, entity_id, island HAVING max(ends) = TIMESTAMP '9999-12-30'
