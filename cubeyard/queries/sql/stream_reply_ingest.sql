-- uses: stated
SELECT * FROM stated
