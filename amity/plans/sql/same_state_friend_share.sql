-- uses: edges, profiles
SELECT e.user_id, count(*) AS profiled_friends,
       sum(CASE WHEN regexp_replace(u.state, '^\s+|\s+$', '', 'g') = regexp_replace(f.state, '^\s+|\s+$', '', 'g') THEN 1 ELSE 0 END) AS same_state,
       sum(CASE WHEN regexp_replace(u.state, '^\s+|\s+$', '', 'g') = regexp_replace(f.state, '^\s+|\s+$', '', 'g') THEN 1 ELSE 0 END) / count(*) AS share
FROM edges e JOIN profiles u ON u.user_id = e.user_id JOIN profiles f ON f.user_id = e.friend_id
GROUP BY e.user_id
