-- uses: edges, events, current
SELECT user_id, list_sort(list(friend_id)) AS friends FROM cur_edges GROUP BY user_id
