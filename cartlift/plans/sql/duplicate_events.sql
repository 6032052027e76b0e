-- The surplus copies of events.
SELECT * FROM visitor_events EXCEPT ALL SELECT DISTINCT * FROM visitor_events
