-- Each entity's list for brand 1: the greatest list id per (kind, entity).
WITH reg AS (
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
)
SELECT kind, entity_id, list_id, list_name FROM lookup
