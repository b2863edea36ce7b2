adj_raw AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\t+$', '') AS s
  FROM adjacency_lines
),
adj_split AS (
  SELECT file_name, line_no, line,
         length(s) - length(replace(s, chr(9), '')) AS tabs,
         trim(split_part(s, chr(9), 1)) AS head,
         split_part(s, chr(9), 2) AS tail
  FROM adj_raw
),
adj_reason AS (
  SELECT file_name, line_no, head, tail,
         CASE WHEN regexp_matches(line, '^\s*$') THEN 'blank'
              WHEN tabs = 0 THEN 'no_tab'
              WHEN tabs > 1 THEN 'extra_fields'
              WHEN NOT regexp_matches(head, '^[+-]?[0-9]+$') OR TRY_CAST(head AS BIGINT) IS NULL THEN 'bad_user_id'
         END AS reason
  FROM adj_split
),
adj_tokens AS (
  SELECT TRY_CAST(head AS BIGINT) AS user_id, trim(tok) AS tok
  FROM adj_reason, unnest(string_split(tail, ',')) AS t(tok)
  WHERE reason IS NULL
),
edges AS (
  SELECT DISTINCT user_id, TRY_CAST(tok AS BIGINT) AS friend_id
  FROM adj_tokens
  WHERE regexp_matches(tok, '^[+-]?[0-9]+$') AND TRY_CAST(tok AS BIGINT) IS NOT NULL
    AND TRY_CAST(tok AS BIGINT) <> user_id
),
fpairs AS (
  SELECT e.user_id AS user_a, e.friend_id AS user_b
  FROM edges e JOIN edges r ON e.user_id = r.friend_id AND e.friend_id = r.user_id
  WHERE e.user_id < e.friend_id
),
fcommon AS (
  SELECT p.user_a, p.user_b, x.friend_id AS c
  FROM fpairs p
  JOIN edges x ON x.user_id = p.user_a
  JOIN edges y ON y.user_id = p.user_b AND y.friend_id = x.friend_id
)
