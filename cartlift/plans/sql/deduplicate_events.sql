-- Each event once.
SELECT DISTINCT * FROM visitor_events
