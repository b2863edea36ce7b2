-- uses: edges, profiles
SELECT e.user_id, regexp_replace(p.state, '^\s+|\s+$', '', 'g') AS state, count(*) AS friends
FROM edges e LEFT JOIN profiles p ON p.user_id = e.friend_id
GROUP BY 1, 2
