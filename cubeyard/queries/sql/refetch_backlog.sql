-- uses: replies
WITH marked AS (
    SELECT *, max(if(status = 'ok', fetched_at, NULL)) OVER (PARTITION BY api_path) AS last_ok_at
    FROM replies
    QUALIFY NOT bool_or(status = 'ok') OVER (PARTITION BY api_path ORDER BY fetched_at DESC, reply_id DESC)
)
SELECT api_path, last(reply_id ORDER BY fetched_at, reply_id) AS last_reply_id,
       last(status ORDER BY fetched_at, reply_id) AS last_status,
       count(*) AS n_failures, min(fetched_at) AS failing_since, last_ok_at
FROM marked GROUP BY ALL
