-- Every user's live events, numbered from the newest.
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, seq DESC, item_id DESC)::INTEGER
           AS "position",
       item_id
FROM live_events
