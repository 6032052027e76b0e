-- Each cart user's number of carts and the time of the first.
SELECT visitorid, count(*) AS carts, min("timestamp") AS first_cart
FROM visitor_events
WHERE event = 'addtocart'
GROUP BY visitorid
