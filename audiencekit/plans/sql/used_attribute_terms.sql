-- Attribute terms whose slug is the chosen value of some variation, within their taxonomy.
SELECT DISTINCT tt.taxonomy, t.slug, t.name
FROM term_taxonomy tt JOIN terms t ON t.term_id = tt.term_id
WHERE tt.taxonomy LIKE 'pa\_%' ESCAPE '\'
  AND EXISTS (SELECT 1 FROM postmeta m WHERE m.meta_key = 'attribute_' || tt.taxonomy AND m.meta_value = t.slug)
