-- Event types with and without an order id.
SELECT DISTINCT transactionid IS NOT NULL AS has_transactionid, event FROM visitor_events
