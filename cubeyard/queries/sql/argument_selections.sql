-- uses: answers
SELECT * EXCLUDE (is_saved, format_code, with_header) FROM answers WHERE NOT is_saved
