-- uses: profiles
SELECT user_id, kept_lines, file_name, line_no FROM prof_ranked WHERE rn = 1 AND kept_lines > 1
