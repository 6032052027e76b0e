-- Carts and purchases of the busiest user or on the busiest item.
SELECT * FROM visitor_events
WHERE event IN ('addtocart', 'transaction')
  AND (visitorid = (SELECT visitorid FROM visitor_events
                    GROUP BY visitorid ORDER BY count(*) DESC, visitorid LIMIT 1)
       OR itemid = (SELECT itemid FROM visitor_events
                    GROUP BY itemid ORDER BY count(*) DESC, itemid LIMIT 1))
