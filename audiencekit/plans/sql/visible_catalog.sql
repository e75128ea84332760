-- Products and variations that can carry a list.
SELECT id,
       CASE WHEN post_type = 'product' THEN 'product' ELSE 'variation' END AS kind,
       CASE WHEN post_type = 'product' THEN id ELSE post_parent END AS product_id,
       post_title AS title,
       post_status AS status
FROM posts
WHERE post_type IN ('product', 'product_variation') AND post_status IN ('publish', 'private')
