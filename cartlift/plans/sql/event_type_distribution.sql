-- Number and share of each event type.
SELECT event, count(*) AS events, count(*) / sum(count(*)) OVER () AS share
FROM visitor_events
GROUP BY event
