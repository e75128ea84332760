-- Each category reachable from a root, named by its path of term names.
WITH RECURSIVE cats AS (
  SELECT tt.term_taxonomy_id AS id, tt.term_id, tt.parent, t.name
  FROM term_taxonomy tt LEFT JOIN terms t ON t.term_id = tt.term_id
  WHERE tt.taxonomy = 'product_cat'
),
edges AS (
  SELECT c.id, (SELECT min(p.id) FROM cats p WHERE p.term_id = c.parent) AS parent_id, c.name FROM cats c
),
walk(id, names) AS (
  SELECT id, [name] FROM edges WHERE parent_id IS NULL
  UNION ALL
  SELECT e.id, list_append(w.names, e.name) FROM walk w JOIN edges e ON e.parent_id = w.id
)
SELECT 'category' AS kind, id AS entity_id, '[Category] ' || array_to_string(names, ' - ') AS list_name,
       ['fname', 'lname', 'order_date'] AS custom_fields
FROM walk
