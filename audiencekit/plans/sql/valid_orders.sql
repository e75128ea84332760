-- New-layout orders that count as bought.
SELECT id AS order_id, substr(post_status, 4) AS status, post_date_gmt AS order_date, post_modified_gmt AS modified_date
FROM posts WHERE post_type = 'shop_order' AND post_status IN ('wc-completed', 'wc-processing')
