-- Each distinct status event routed to subscribe or unsubscribe by its new status.
SELECT DISTINCT event_id, ts, order_id, new_status,
       CASE WHEN new_status IN ('processing', 'completed') THEN 'subscribe' ELSE 'unsubscribe' END AS action
FROM status_events
WHERE new_status IN ('processing', 'completed', 'refunded', 'cancelled')
