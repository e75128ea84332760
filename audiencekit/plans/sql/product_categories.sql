-- Distinct direct category links of product posts.
SELECT DISTINCT tr.object_id AS product_id, tr.term_taxonomy_id AS category_id
FROM term_relationships tr
JOIN term_taxonomy tt ON tt.term_taxonomy_id = tr.term_taxonomy_id AND tt.taxonomy = 'product_cat'
JOIN posts p ON p.id = tr.object_id AND p.post_type = 'product'
