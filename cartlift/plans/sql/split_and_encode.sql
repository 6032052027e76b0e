-- The study's features with their split and codes.
-- uses: research_event_features, item_codes
SELECT CASE WHEN "timestamp" < TIMESTAMP '2015-09-01' THEN 'train' ELSE 'test' END AS split,
       f.*,
       (dense_rank() OVER (ORDER BY user_id) - 1)::INTEGER AS user_id_enc,
       item_id_enc,
       (dense_rank() OVER (ORDER BY categoryid) - 1)::INTEGER AS categoryid_enc,
       (dense_rank() OVER (ORDER BY parentid) - 1)::INTEGER AS parentid_enc
FROM research_event_features f JOIN item_codes c ON c.item_id = f.item_id
