-- The smallest product_type slug of each product and the label it puts in list names.
WITH types AS (
  SELECT tr.object_id AS product_id, min(t.slug COLLATE "binary") AS slug
  FROM term_relationships tr
  JOIN term_taxonomy tt ON tt.term_taxonomy_id = tr.term_taxonomy_id AND tt.taxonomy = 'product_type'
  JOIN terms t ON t.term_id = tt.term_id
  GROUP BY tr.object_id
)
SELECT p.id AS product_id, ty.slug,
       CASE WHEN ty.slug IS NULL OR ty.slug IN ('simple', 'variable') THEN ''
            ELSE array_to_string(list_transform(string_split(replace(ty.slug, '-', ' '), ' '),
                   lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') || ' ' END AS label
FROM posts p LEFT JOIN types ty ON ty.product_id = p.id
WHERE p.post_type = 'product'
