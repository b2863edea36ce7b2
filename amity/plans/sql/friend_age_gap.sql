-- uses: edges, profiles
SELECT e.user_id, count(*) AS friends_with_age, avg(abs(u.age - f.age)) AS avg_gap
FROM edges e JOIN ages u ON u.user_id = e.user_id JOIN ages f ON f.user_id = e.friend_id
WHERE u.age IS NOT NULL AND f.age IS NOT NULL
GROUP BY e.user_id
