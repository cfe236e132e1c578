WITH RECURSIVE queue AS MATERIALIZED (
    SELECT request_id, received_at, dense_rank() OVER (ORDER BY spec) AS call_no,
        row_number() OVER (PARTITION BY spec ORDER BY received_at, request_id) AS turn
    FROM fetch_specs WHERE problem IS NULL
), walk AS (
    SELECT *, request_id AS served_by, received_at AS fetched_at FROM queue WHERE turn = 1
    UNION ALL
    SELECT q.*, if(q.received_at < fetched_at + INTERVAL 1 HOUR, served_by, q.request_id),
        if(q.received_at < fetched_at + INTERVAL 1 HOUR, fetched_at, q.received_at)
    FROM walk w JOIN queue q ON q.call_no = w.call_no AND q.turn = w.turn + 1
)
SELECT request_id, request_id = served_by AS fetches, served_by,
    date_diff('microsecond', fetched_at, received_at) / 1e6 AS age_s
FROM walk
