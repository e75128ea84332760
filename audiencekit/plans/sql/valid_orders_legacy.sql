-- Old-layout orders whose status term is completed or processing (completed wins).
WITH linked AS (
  SELECT tr.object_id AS id, min(CASE t.slug WHEN 'completed' THEN 1 ELSE 2 END) AS r
  FROM term_relationships tr
  JOIN term_taxonomy tt ON tt.term_taxonomy_id = tr.term_taxonomy_id AND tt.taxonomy = 'shop_order_status'
  JOIN terms t ON t.term_id = tt.term_id
  WHERE t.slug IN ('completed', 'processing')
  GROUP BY tr.object_id
)
SELECT p.id AS order_id, CASE l.r WHEN 1 THEN 'completed' ELSE 'processing' END AS status,
       p.post_date_gmt AS order_date, p.post_modified_gmt AS modified_date
FROM posts p JOIN linked l ON l.id = p.id
WHERE p.post_type = 'shop_order' AND p.post_status = 'publish'
