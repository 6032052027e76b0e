-- Events per user, and carts per user who has one.
SELECT count(*) / nullif(count(DISTINCT visitorid), 0) AS avg_events,
       count(*) FILTER (event = 'addtocart')
           / nullif(count(DISTINCT visitorid) FILTER (event = 'addtocart'), 0) AS avg_carts
FROM visitor_events
