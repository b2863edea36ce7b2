-- uses: edges
SELECT degree, count(*) AS users
FROM (SELECT user_id, count(*) AS degree FROM edges GROUP BY user_id)
GROUP BY degree
