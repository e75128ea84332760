-- Valid orders of the address of each revoking order.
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
)
SELECT r.order_id, CAST((SELECT count(*) FROM valid v JOIN emails ev ON ev.order_id = v.order_id WHERE ev.email_key = er.email_key) AS BIGINT) AS user_order_count
FROM revoking r JOIN emails er ON er.order_id = r.order_id
