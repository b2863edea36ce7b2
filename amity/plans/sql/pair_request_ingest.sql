SELECT least(user_a, user_b) AS user_a, greatest(user_a, user_b) AS user_b,
       count(DISTINCT request_id) AS requests,
       timezone('UTC', min(requested_at)) AS first_requested_at
FROM pair_requests
WHERE user_b IS NOT NULL AND user_a <> user_b
GROUP BY 1, 2
