-- The blended lists of the requesting users.
-- uses: blended_lists
SELECT * FROM blended_lists SEMI JOIN request_log USING (user_id)
