-- uses: batches
SELECT * FROM batches
