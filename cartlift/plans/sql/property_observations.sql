-- Both parts of the property history, with minute times.
SELECT date_trunc('minute', make_timestamp("timestamp" * 1000)) AS "timestamp",
       itemid AS item_id, property, value
FROM (SELECT * FROM item_properties_a UNION ALL SELECT * FROM item_properties_b)
