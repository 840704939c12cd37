-- uses: replies
SELECT reply_id, status, if(status = 'ok', greatest(len(objects) - header_rows, 0), NULL) AS n_records,
       if(status = 'unknown_table', left(words[2], -1), NULL) AS missing_table
FROM replies
