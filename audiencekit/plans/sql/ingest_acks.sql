-- List ids assigned in replies: data of successful list replies, created ids of subscribe replies.
WITH parsed AS (
  SELECT message_id, batch_id, brand_id, action, try_cast(body AS JSON) AS doc
  FROM service_replies WHERE error IS NULL AND json_valid(body)
),
objects AS (SELECT * FROM parsed WHERE json_type(doc) = 'OBJECT'),
maps AS (
  SELECT message_id, batch_id, brand_id, doc -> 'data' AS m FROM objects
  WHERE action IN ('fetch_and_create_list', 'update_list') AND doc ->> 'ACK' = 'Success' AND json_type(doc -> 'data') = 'OBJECT'
  UNION ALL
  SELECT message_id, batch_id, brand_id, doc -> 'created_list_ids' FROM objects
  WHERE action = 'bulk_subscribe' AND json_type(doc -> 'created_list_ids') = 'OBJECT'
),
entries AS (
  SELECT message_id, batch_id, brand_id, k AS key, m ->> k AS list_id
  FROM maps, unnest(json_keys(m)) AS t(k)
),
entity_rows AS (
  SELECT message_id, batch_id, brand_id, split_part(key, ':', 1) AS kind,
         try_cast(substr(key, length(split_part(key, ':', 1)) + 2) AS BIGINT) AS entity_id, list_id
  FROM entries WHERE contains(key, ':')
)
SELECT DISTINCT * FROM (
  SELECT * FROM entity_rows
  WHERE kind IN ('product', 'variation', 'category') AND entity_id IS NOT NULL AND list_id IS NOT NULL AND list_id <> ''
  UNION ALL
  SELECT message_id, batch_id, brand_id, 'master', NULL, doc ->> 'main_list_id' FROM objects
  WHERE doc ->> 'ACK' = 'Success' AND json_type(doc -> 'main_list_id') = 'VARCHAR' AND doc ->> 'main_list_id' <> ''
)
