-- Slug to name for category and attribute taxonomies.
SELECT tt.taxonomy, t.slug, t.name, tt.term_taxonomy_id
FROM term_taxonomy tt JOIN terms t ON t.term_id = tt.term_id
WHERE tt.taxonomy = 'product_cat' OR starts_with(tt.taxonomy, 'pa_')
