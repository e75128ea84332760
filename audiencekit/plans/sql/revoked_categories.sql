-- Direct categories of revoked products.
WITH valid AS (
  SELECT id AS order_id, post_date_gmt AS order_date, post_modified_gmt AS modified_date FROM posts
  WHERE post_type = 'shop_order' AND post_status IN ('wc-completed', 'wc-processing')
  UNION
  SELECT p.id, p.post_date_gmt, p.post_modified_gmt FROM posts p
  JOIN term_relationships tr ON tr.object_id = p.id
  JOIN term_taxonomy tt ON tt.term_taxonomy_id = tr.term_taxonomy_id AND tt.taxonomy = 'shop_order_status'
  JOIN terms t ON t.term_id = tt.term_id AND t.slug IN ('completed', 'processing')
  WHERE p.post_type = 'shop_order' AND p.post_status = 'publish'
),
revoking AS (
  SELECT id AS order_id, post_modified_gmt AS modified_date FROM posts
  WHERE post_type = 'shop_order' AND post_status IN ('wc-refunded', 'wc-cancelled')
  UNION
  SELECT p.id, p.post_modified_gmt FROM posts p
  JOIN term_relationships tr ON tr.object_id = p.id
  JOIN term_taxonomy tt ON tt.term_taxonomy_id = tr.term_taxonomy_id AND tt.taxonomy = 'shop_order_status'
  JOIN terms t ON t.term_id = tt.term_id AND t.slug IN ('refunded', 'cancelled')
  WHERE p.post_type = 'shop_order' AND p.post_status = 'publish'
),
emails AS (
  SELECT post_id AS order_id, meta_value AS email, lower(trim(meta_value)) AS email_key FROM (
    SELECT post_id, meta_value, row_number() OVER (PARTITION BY post_id ORDER BY meta_id) AS rn
    FROM postmeta WHERE meta_key = '_billing_email') WHERE rn = 1 AND coalesce(lower(trim(meta_value)), '') <> ''
),
ids AS (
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
),
contents AS (
  SELECT DISTINCT l.order_id, k.kind, k.entity_id FROM lines l,
  LATERAL (SELECT 'product' AS kind, l.product_id AS entity_id UNION ALL SELECT 'variation', l.variation_id) k
  WHERE k.entity_id IS NOT NULL
),
held AS (
  SELECT DISTINCT e.email_key, c.kind, c.entity_id FROM contents c
  JOIN valid v ON v.order_id = c.order_id JOIN emails e ON e.order_id = c.order_id
),
revoked AS (
  SELECT c.order_id, c.kind, c.entity_id FROM contents c
  JOIN revoking r ON r.order_id = c.order_id JOIN emails e ON e.order_id = c.order_id
  WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.email_key = e.email_key AND h.kind = c.kind AND h.entity_id = c.entity_id)
),
cats AS (
  SELECT DISTINCT tr.object_id AS product_id, tr.term_taxonomy_id AS category_id
  FROM term_relationships tr
  JOIN term_taxonomy tt ON tt.term_taxonomy_id = tr.term_taxonomy_id AND tt.taxonomy = 'product_cat'
)
SELECT DISTINCT r.order_id, 'category' AS kind, c.category_id AS entity_id
FROM revoked r JOIN cats c ON c.product_id = r.entity_id WHERE r.kind = 'product'
