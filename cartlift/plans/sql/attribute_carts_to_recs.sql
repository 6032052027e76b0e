-- Each delivered cart with the last earlier answer that listed its item to its user.
-- uses: ingest_event_csv, replay_requests
WITH carts AS (
    SELECT file_name, line_no, "timestamp", visitorid AS user_id, itemid AS item_id
    FROM ingest_event_csv WHERE event = 'addtocart'
), listed AS (
    SELECT * FROM replay_requests JOIN request_log USING (request_id) WHERE latency_s IS NOT NULL
), earlier AS (
    SELECT file_name, line_no, request_id, ts, endpoint, "position", l.item_id = c.item_id AS hit
    FROM carts c
    JOIN listed l ON l.user_id = c.user_id AND epoch_us(ts) < "timestamp"::HUGEINT * 1000
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no
                               ORDER BY hit DESC, ts DESC, request_id DESC, "position") = 1
)
SELECT c.*, hit IS NOT NULL AS served, if(hit, request_id, NULL) AS request_id,
       if(hit, ts, NULL) AS request_ts, if(hit, endpoint, NULL) AS endpoint,
       if(hit, "position", NULL) AS "position"
FROM carts c LEFT JOIN earlier USING (file_name, line_no)
