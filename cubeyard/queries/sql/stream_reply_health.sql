-- uses: replies
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_replies,
       count(*) FILTER (status != 'ok') AS n_failed, count(*) FILTER (status = 'server_error') AS n_server_errors,
       sum(if(status = 'ok', greatest(len(objects) - header_rows, 0), 0))::BIGINT AS n_records
FROM replies GROUP BY ALL
