-- uses: revisions
SELECT * FROM revisions
