-- uses: edges, profiles
SELECT p.user_id, (SELECT count(*) FROM edges e WHERE e.friend_id = p.user_id) AS listed_by
FROM profiles p
WHERE p.user_id NOT IN (SELECT user_id FROM edges)
