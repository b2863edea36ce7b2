-- uses: edges
SELECT user_id, list_sort(list(friend_id)) AS friends FROM edges GROUP BY user_id
