-- The status log: one row per distinct event.
SELECT DISTINCT event_id, ts, order_id, old_status, new_status FROM status_events
