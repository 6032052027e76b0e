-- Users who appear both in and after the training period.
-- uses: study_events
SELECT user_id FROM study_events WHERE split <> 'train'
INTERSECT
SELECT user_id FROM study_events WHERE split = 'train'
