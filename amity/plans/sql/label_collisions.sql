-- uses: profiles
SELECT name || ':' || state AS label, count(*) AS users FROM profiles
GROUP BY 1 HAVING count(*) > 1
