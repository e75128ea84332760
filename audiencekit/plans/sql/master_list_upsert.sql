-- Each brand's master list, replaced by the latest successful list-creation reply.
WITH parsed AS (
  SELECT brand_id, batch_id, message_id, try_cast(body AS JSON) AS doc
  FROM service_replies
  WHERE action = 'fetch_and_create_list' AND error IS NULL AND json_valid(body)
),
candidates AS (
  SELECT brand_id, batch_id, message_id, doc ->> 'main_list_id' AS list_id
  FROM parsed
  WHERE json_type(doc) = 'OBJECT' AND doc ->> 'ACK' = 'Success'
    AND json_type(doc -> 'main_list_id') = 'VARCHAR' AND doc ->> 'main_list_id' <> ''
),
winners AS (
  SELECT brand_id, arg_max(list_id, (batch_id, message_id)) AS list_id FROM candidates GROUP BY brand_id
)
SELECT coalesce(w.brand_id, m.brand_id) AS brand_id, coalesce(w.list_id, m.list_id) AS list_id
FROM master_lists m FULL JOIN winners w ON w.brand_id = m.brand_id
