-- uses: edges
SELECT user_a, user_b, count(*) AS mutual_count, list_sort(list(c)) AS mutual_friends
FROM fcommon GROUP BY user_a, user_b
