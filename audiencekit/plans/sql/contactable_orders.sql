-- Valid orders of both layouts with a non-empty address.
WITH legacy AS (
  SELECT tr.object_id AS id, min(CASE t.slug WHEN 'completed' THEN 1 ELSE 2 END) AS r
  FROM term_relationships tr
  JOIN term_taxonomy tt ON tt.term_taxonomy_id = tr.term_taxonomy_id AND tt.taxonomy = 'shop_order_status'
  JOIN terms t ON t.term_id = tt.term_id
  WHERE t.slug IN ('completed', 'processing')
  GROUP BY tr.object_id
),
valid AS (
  SELECT id AS order_id, substr(post_status, 4) AS status, post_date_gmt AS order_date
  FROM posts WHERE post_type = 'shop_order' AND post_status IN ('wc-completed', 'wc-processing')
  UNION ALL
  SELECT p.id, CASE l.r WHEN 1 THEN 'completed' ELSE 'processing' END, p.post_date_gmt
  FROM posts p JOIN legacy l ON l.id = p.id WHERE p.post_type = 'shop_order' AND p.post_status = 'publish'
),
ranked AS (
  SELECT post_id, meta_key, meta_value, row_number() OVER (PARTITION BY post_id, meta_key ORDER BY meta_id) AS rn
  FROM postmeta WHERE meta_key IN ('_billing_email', '_billing_first_name', '_billing_last_name')
),
contacts AS (
  SELECT post_id AS order_id,
         max(CASE WHEN meta_key = '_billing_email' THEN meta_value END) AS email,
         max(CASE WHEN meta_key = '_billing_first_name' THEN meta_value END) AS fname,
         max(CASE WHEN meta_key = '_billing_last_name' THEN meta_value END) AS lname
  FROM ranked WHERE rn = 1 GROUP BY post_id
)
SELECT v.order_id, v.status, v.order_date, c.email, lower(trim(c.email)) AS email_key, c.fname, c.lname
FROM valid v JOIN contacts c ON c.order_id = v.order_id
WHERE coalesce(lower(trim(c.email)), '') <> ''
