-- The offline lists of the requesting users.
-- uses: offline_lists
SELECT * FROM offline_lists SEMI JOIN request_log USING (user_id)
