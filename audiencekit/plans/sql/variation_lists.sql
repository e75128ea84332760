-- Each visible variation of a visible parent that has an attribute row, named from its values.
WITH visible AS (
  SELECT id, post_parent, post_title, post_type FROM posts
  WHERE post_type IN ('product', 'product_variation') AND post_status IN ('publish', 'private')
),
labels AS (
  SELECT tr.object_id AS product_id, min(t.slug COLLATE "binary") AS slug
  FROM term_relationships tr
  JOIN term_taxonomy tt ON tt.term_taxonomy_id = tr.term_taxonomy_id AND tt.taxonomy = 'product_type'
  JOIN terms t ON t.term_id = tt.term_id
  GROUP BY tr.object_id
),
parents AS (
  SELECT v.id AS product_id, v.post_title AS title,
         CASE WHEN l.slug IS NULL OR l.slug IN ('simple', 'variable') THEN ''
              ELSE array_to_string(list_transform(string_split(replace(l.slug, '-', ' '), ' '),
                     lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') || ' ' END AS label
  FROM visible v LEFT JOIN labels l ON l.product_id = v.id
  WHERE v.post_type = 'product'
    AND EXISTS (SELECT 1 FROM postmeta m WHERE m.post_id = v.id AND m.meta_key = '_product_attributes')
),
attr_terms AS (
  SELECT tt.taxonomy, t.slug, min(t.name) AS name FROM term_taxonomy tt JOIN terms t ON t.term_id = tt.term_id
  WHERE starts_with(tt.taxonomy, 'pa_') GROUP BY tt.taxonomy, t.slug
),
attrs AS (
  SELECT m.post_id, m.meta_id, m.meta_value,
         coalesce(CASE WHEN starts_with(m.meta_key, 'attribute_pa_') THEN a.name END, m.meta_value) AS shown
  FROM postmeta m
  LEFT JOIN attr_terms a ON a.taxonomy = substr(m.meta_key, 11) AND a.slug = m.meta_value
  WHERE starts_with(m.meta_key, 'attribute_')
),
vals AS (
  SELECT post_id,
         coalesce(string_agg(shown, ', ' ORDER BY meta_id) FILTER (WHERE meta_value IS NOT NULL AND meta_value NOT IN ('', 'a:0:{}')), '') AS joined
  FROM attrs GROUP BY post_id
)
SELECT 'variation' AS kind, v.id AS entity_id,
       '[' || p.label || 'Variation] ' || p.title || ' - ' || vals.joined AS list_name,
       ['fname', 'lname', 'order_date'] AS custom_fields
FROM visible v JOIN parents p ON p.product_id = v.post_parent JOIN vals ON vals.post_id = v.id
WHERE v.post_type = 'product_variation'
