-- Distinct products and variations of every order, bundled lines included.
WITH ids AS (
  SELECT order_item_id,
         max(CASE WHEN meta_key = '_product_id' THEN meta_value END) AS p,
         max(CASE WHEN meta_key = '_variation_id' THEN meta_value END) AS v
  FROM (SELECT order_item_id, meta_key, meta_value,
               row_number() OVER (PARTITION BY order_item_id, meta_key ORDER BY meta_id) AS rn
        FROM order_itemmeta WHERE meta_key IN ('_product_id', '_variation_id'))
  WHERE rn = 1 GROUP BY order_item_id
),
lines AS (
  SELECT i.order_item_id, i.order_id, i.order_item_name AS item_name,
         nullif(try_cast(trim(ids.p) AS BIGINT), 0) AS product_id,
         nullif(try_cast(trim(ids.v) AS BIGINT), 0) AS variation_id,
         EXISTS (SELECT 1 FROM order_itemmeta m WHERE m.order_item_id = i.order_item_id
                 AND m.meta_key = '_chained_product_of') AS chained
  FROM order_items i LEFT JOIN ids ON ids.order_item_id = i.order_item_id
  WHERE i.order_item_type = 'line_item'
)
SELECT DISTINCT l.order_id, k.kind, k.entity_id FROM lines l
JOIN posts p ON p.id = l.order_id AND p.post_type = 'shop_order',
LATERAL (SELECT 'product' AS kind, l.product_id AS entity_id UNION ALL SELECT 'variation', l.variation_id) k
WHERE k.entity_id IS NOT NULL
