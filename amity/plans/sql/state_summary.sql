-- uses: edges, profiles
, deg AS (SELECT user_id, count(*) AS d FROM edges GROUP BY user_id)
SELECT regexp_replace(p.state, '^\s+|\s+$', '', 'g') AS state, count(*) AS users, count(d.d) AS listed_users,
       avg(d.d) AS avg_degree, avg(a.age) AS avg_age
FROM profiles p JOIN ages a ON a.user_id = p.user_id LEFT JOIN deg d ON d.user_id = p.user_id
GROUP BY 1
