-- Billing address and names per order, lowest meta_id per key.
WITH ranked AS (
  SELECT post_id, meta_key, meta_value,
         row_number() OVER (PARTITION BY post_id, meta_key ORDER BY meta_id) AS rn
  FROM postmeta WHERE meta_key IN ('_billing_email', '_billing_first_name', '_billing_last_name')
)
SELECT r.post_id AS order_id,
       max(CASE WHEN meta_key = '_billing_email' THEN meta_value END) AS email,
       max(CASE WHEN meta_key = '_billing_first_name' THEN meta_value END) AS fname,
       max(CASE WHEN meta_key = '_billing_last_name' THEN meta_value END) AS lname
FROM ranked r JOIN posts p ON p.id = r.post_id AND p.post_type = 'shop_order'
WHERE rn = 1
GROUP BY r.post_id
