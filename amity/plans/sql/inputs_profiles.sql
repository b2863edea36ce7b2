prof_split AS (
  SELECT file_name, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM profile_lines
),
prof_reason AS (
  SELECT *,
         CASE WHEN regexp_matches(line, '^\s*$') THEN 'blank'
              WHEN len(f) <> 10 THEN 'field_count'
              WHEN NOT regexp_matches(trim(f[1]), '^[+-]?[0-9]+$') OR TRY_CAST(trim(f[1]) AS BIGINT) IS NULL THEN 'bad_user_id'
         END AS reason
  FROM prof_split
),
prof_kept AS (
  SELECT DISTINCT file_name, line_no, TRY_CAST(trim(f[1]) AS BIGINT) AS user_id,
         f[2] AS name, f[3] AS last_name, f[4] AS street, f[5] AS city, f[6] AS state,
         f[7] AS zip, f[8] AS country, f[9] AS username,
         CASE WHEN regexp_matches(f[10], '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              THEN CAST(try_strptime(f[10], '%m/%d/%Y') AS DATE) END AS dob
  FROM prof_reason WHERE reason IS NULL
),
prof_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY file_name DESC, line_no DESC) AS rn,
         count(*) OVER (PARTITION BY user_id) AS kept_lines
  FROM prof_kept
),
profiles AS (
  SELECT user_id, name, last_name, street, city, state, zip, country, username, dob
  FROM prof_ranked WHERE rn = 1
),
ages AS (
  SELECT user_id,
         CAST(floor((DATE '2019-09-29' - dob) / 365.25) AS BIGINT) AS age,
         CAST(floor((DATE '2019-09-29' - make_date(year(dob), 1, day(dob))) / 365.25) AS BIGINT) AS age_month_ignored
  FROM profiles
)
