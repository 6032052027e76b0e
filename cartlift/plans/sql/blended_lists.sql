-- The blended list of every user who has an offline or an online one.
-- uses: offline_lists, online_recs
WITH places AS (
    SELECT user_id, "position" AS place,
           if("position" % 2 = 1, coalesce(f.item_id, n.item_id), coalesce(n.item_id, f.item_id))
               AS item_id
    FROM offline_lists f FULL JOIN online_recs n USING (user_id, "position")
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY min(place))::INTEGER AS "position",
       item_id
FROM places
GROUP BY user_id, item_id
