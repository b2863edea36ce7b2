-- uses: edges, events, periods
, shown AS (
  SELECT suggestion_id, accepted, timezone('UTC', shown_at) AS shown_at,
         least(user_id, candidate_id) AS user_a, greatest(user_id, candidate_id) AS user_b
  FROM suggestion_outcomes
)
SELECT s.suggestion_id, s.accepted,
       count(p.user_a) FILTER ((p.valid_from IS NULL OR p.valid_from <= s.shown_at) AND (p.valid_to IS NULL OR p.valid_to > s.shown_at)) > 0 AS friends_when_shown,
       min(p.valid_from) FILTER (p.valid_from > s.shown_at) AS befriended_at
FROM shown s LEFT JOIN periods p ON p.user_a = s.user_a AND p.user_b = s.user_b
GROUP BY s.suggestion_id, s.accepted
