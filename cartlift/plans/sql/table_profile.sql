-- Type and fill of every source column.
-- uses: source_rows
WITH totals AS (
    SELECT table_name, count(*) AS n, min("timestamp") AS low, max("timestamp") AS high,
           MAP {'timestamp': count("timestamp"), 'visitorid': count(visitorid),
                'event': count(event), 'itemid': count(itemid),
                'transactionid': count(transactionid), 'property': count(property),
                'value': count(value), 'categoryid': count(categoryid),
                'parentid': count(parentid)} AS filled
    FROM source_rows GROUP BY table_name
), declared AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (VALUES ('visitor_events', ['timestamp', 'visitorid', 'event', 'itemid', 'transactionid']),
                 ('item_properties_a', ['timestamp', 'itemid', 'property', 'value']),
                 ('item_properties_b', ['timestamp', 'itemid', 'property', 'value']),
                 ('category_tree', ['categoryid', 'parentid'])) t(table_name, names)
)
SELECT table_name, column_name,
       if(column_name IN ('event', 'property', 'value'), 'string', 'bigint') AS data_type,
       coalesce(n, 0) AS row_count, coalesce(filled[column_name], 0) AS non_null,
       if(column_name = 'timestamp', low, NULL) AS min_timestamp,
       if(column_name = 'timestamp', high, NULL) AS max_timestamp
FROM declared LEFT JOIN totals USING (table_name)
