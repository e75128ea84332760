-- Line items that are not bundle components.
WITH ranked AS (
  SELECT order_item_id, meta_key, meta_value,
         row_number() OVER (PARTITION BY order_item_id, meta_key ORDER BY meta_id) AS rn
  FROM order_itemmeta WHERE meta_key IN ('_product_id', '_variation_id')
),
ids AS (
  SELECT order_item_id,
         max(CASE WHEN meta_key = '_product_id' THEN meta_value END) AS p,
         max(CASE WHEN meta_key = '_variation_id' THEN meta_value END) AS v
  FROM ranked WHERE rn = 1 GROUP BY order_item_id
)
SELECT i.order_item_id, i.order_id, i.order_item_name AS item_name,
       nullif(try_cast(trim(ids.p) AS BIGINT), 0) AS product_id,
       nullif(try_cast(trim(ids.v) AS BIGINT), 0) AS variation_id
FROM order_items i LEFT JOIN ids ON ids.order_item_id = i.order_item_id
WHERE i.order_item_type = 'line_item'
  AND NOT EXISTS (SELECT 1 FROM order_itemmeta m WHERE m.order_item_id = i.order_item_id AND m.meta_key = '_chained_product_of')
