-- uses: edges
SELECT e.user_id, e.friend_id FROM edges e
WHERE NOT EXISTS (SELECT 1 FROM edges r WHERE r.user_id = e.friend_id AND r.friend_id = e.user_id)
