-- The current values of the common properties, one row per item.
-- uses: common_items, upsert_latest_properties
SELECT item_id,
       max(value) FILTER (property = 'available') AS available,
       max(value) FILTER (property = 'categoryid') AS categoryid,
       max(value) FILTER (property = '790') AS p_790,
       max(value) FILTER (property = '888') AS p_888,
       max(value) FILTER (property = '283') AS p_283,
       max(value) FILTER (property = '6') AS p_6,
       max(value) FILTER (property = '678') AS p_678,
       max(value) FILTER (property = '364') AS p_364,
       max(value) FILTER (property = '776') AS p_776,
       max(value) FILTER (property = '764') AS p_764,
       max(value) FILTER (property = '159') AS p_159,
       max(value) FILTER (property = '112') AS p_112
FROM common_items LEFT JOIN upsert_latest_properties USING (item_id)
GROUP BY item_id
