-- uses: edges, profiles
SELECT friend_id, count(*) AS listed_by FROM edges
WHERE friend_id NOT IN (SELECT user_id FROM profiles)
GROUP BY friend_id
