-- uses: edges
SELECT user_id, count(*) AS degree FROM edges GROUP BY user_id
ORDER BY degree DESC, user_id LIMIT 100
