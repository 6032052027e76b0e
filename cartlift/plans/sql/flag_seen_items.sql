-- Each stored score with the user's number of training events on its item.
-- uses: study_events
SELECT *, times_seen > 0 AS viewed
FROM (SELECT s.*, (SELECT count(*) FROM study_events e
                   WHERE split = 'train' AND e.user_id = s.user_id AND e.item_id = s.item_id)
                      AS times_seen
      FROM stored_scores s)
