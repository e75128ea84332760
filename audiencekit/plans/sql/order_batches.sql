-- Valid orders of both layouts, numbered by id and cut into pages of 100.
WITH valid AS (
  SELECT id FROM posts WHERE post_type = 'shop_order' AND post_status IN ('wc-completed', 'wc-processing')
  UNION
  SELECT p.id FROM posts p
  JOIN term_relationships tr ON tr.object_id = p.id
  JOIN term_taxonomy tt ON tt.term_taxonomy_id = tr.term_taxonomy_id AND tt.taxonomy = 'shop_order_status'
  JOIN terms t ON t.term_id = tt.term_id AND t.slug IN ('completed', 'processing')
  WHERE p.post_type = 'shop_order' AND p.post_status = 'publish'
)
SELECT id AS order_id, CAST((row_number() OVER (ORDER BY id) - 1) // 100 AS BIGINT) AS batch_id FROM valid
