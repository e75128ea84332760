-- Customer-facing attribute fields of each line item.
WITH attr_terms AS (
  SELECT tt.taxonomy, t.slug, min(t.name) AS name FROM term_taxonomy tt JOIN terms t ON t.term_id = tt.term_id
  WHERE starts_with(tt.taxonomy, 'pa_') GROUP BY tt.taxonomy, t.slug
),
attr_rows AS (
  SELECT m.order_item_id, m.meta_id,
         CASE WHEN starts_with(m.meta_key, 'pa_') THEN substr(m.meta_key, 4) ELSE m.meta_key END AS key,
         coalesce(a.name, m.meta_value) AS value
  FROM order_itemmeta m
  JOIN order_items i ON i.order_item_id = m.order_item_id AND i.order_item_type = 'line_item'
  LEFT JOIN attr_terms a ON starts_with(m.meta_key, 'pa_') AND a.taxonomy = m.meta_key AND a.slug = m.meta_value
  WHERE NOT starts_with(m.meta_key, '_') AND m.meta_value IS NOT NULL
),
attrs AS (
  SELECT order_item_id, map_from_entries(list({'key': key, 'value': value} ORDER BY key)) AS fields FROM (
    SELECT order_item_id, key, arg_max(value, meta_id) AS value FROM attr_rows GROUP BY order_item_id, key
  ) GROUP BY order_item_id
)
SELECT order_item_id, fields FROM attrs
