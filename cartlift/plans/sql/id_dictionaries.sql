-- The four dictionaries of the study.
-- uses: split_and_encode, item_codes
SELECT 'item_id' AS dictionary, item_id AS value, item_id_enc AS code FROM item_codes
UNION SELECT 'user_id', user_id, user_id_enc FROM split_and_encode
UNION SELECT 'categoryid', categoryid, categoryid_enc FROM split_and_encode
UNION SELECT 'parentid', parentid, parentid_enc FROM split_and_encode
