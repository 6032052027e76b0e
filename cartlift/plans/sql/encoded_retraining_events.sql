-- The retraining's features with their split and codes.
-- uses: event_features, item_codes
SELECT CASE WHEN "timestamp" < max("timestamp") OVER () - INTERVAL 30 DAY THEN 'train'
            WHEN "timestamp" < max("timestamp") OVER () - INTERVAL 3 DAY THEN 'labels'
            ELSE 'holdout' END AS split,
       f.*,
       (dense_rank() OVER (ORDER BY user_id) - 1)::INTEGER AS user_id_enc,
       item_id_enc,
       (dense_rank() OVER (ORDER BY categoryid) - 1)::INTEGER AS categoryid_enc,
       (dense_rank() OVER (ORDER BY parentid) - 1)::INTEGER AS parentid_enc
FROM event_features f JOIN item_codes c ON c.item_id = f.item_id
