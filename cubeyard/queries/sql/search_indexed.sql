-- uses: title_matches
SELECT * FROM title_matches
