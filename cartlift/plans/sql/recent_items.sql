-- Each user's ten newest items.
-- uses: ordered_live_events
SELECT * FROM ordered_live_events WHERE "position" <= 10
