ev_valid AS (
  SELECT event_id, least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
         user_id AS actor, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS action,
         timezone('UTC', event_time) AS event_time, timezone('UTC', received_at) AS received_at
  FROM friend_events
  WHERE friend_id IS NOT NULL AND friend_id <> user_id
    AND lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('add', 'remove')
),
events AS (
  SELECT event_id, min(user_a) AS user_a, min(user_b) AS user_b, min(actor) AS actor,
         min(action) AS action, min(event_time) AS event_time,
         min(received_at) AS received_at, count(DISTINCT received_at) AS deliveries
  FROM ev_valid GROUP BY event_id
)
