-- Backfill: each order and direct category of a bought product on the category's list.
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
bought AS (
  SELECT l.* FROM lines l JOIN valid v ON v.order_id = l.order_id JOIN emails e ON e.order_id = l.order_id
  WHERE NOT l.chained
),
reg AS (
  SELECT s.id AS entity_id, s.list_id, s.list_name,
    CASE WHEN regexp_matches(s.list_name, '^\[[^\]]*Product\]') THEN 'product'
         WHEN regexp_matches(s.list_name, '^\[[^\]]*Variation\]') THEN 'variation'
         WHEN starts_with(s.list_name, '[Category]') THEN 'category'
         WHEN EXISTS (SELECT 1 FROM posts p WHERE p.id = s.id AND p.post_type = 'product') THEN 'product'
         WHEN EXISTS (SELECT 1 FROM posts p WHERE p.id = s.id AND p.post_type = 'product_variation') THEN 'variation'
         WHEN EXISTS (SELECT 1 FROM term_taxonomy t WHERE t.term_taxonomy_id = s.id AND t.taxonomy = 'product_cat') THEN 'category'
    END AS kind
  FROM saved_lists s WHERE s.brand_id = '1'
),
lookup AS (
  SELECT kind, entity_id, max(list_id) AS list_id, arg_max(list_name, list_id) AS list_name
  FROM reg WHERE kind IS NOT NULL GROUP BY kind, entity_id
),
cats AS (
  SELECT DISTINCT tr.object_id AS product_id, tr.term_taxonomy_id AS category_id
  FROM term_relationships tr
  JOIN term_taxonomy tt ON tt.term_taxonomy_id = tr.term_taxonomy_id AND tt.taxonomy = 'product_cat'
)
SELECT DISTINCT b.order_id, c.category_id AS entity_id, r.list_id
FROM bought b JOIN cats c ON c.product_id = b.product_id
JOIN lookup r ON r.kind = 'category' AND r.entity_id = c.category_id
