-- Each distinct status event's validity interval within its order, by (ts, event_id).
WITH events AS (SELECT DISTINCT event_id, ts, order_id, new_status FROM status_events)
SELECT event_id, order_id, new_status AS status, ts AS valid_from,
       lead(ts) OVER (PARTITION BY order_id ORDER BY ts, event_id) AS valid_to
FROM events
