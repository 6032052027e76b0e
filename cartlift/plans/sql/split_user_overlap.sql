-- Events and users of train and test, and their overlap.
-- uses: study_users, common_users, cold_users
SELECT coalesce(sum(train), 0)::BIGINT AS train_events,
       coalesce(sum(test), 0)::BIGINT AS test_events,
       count(*) FILTER (train > 0) AS train_users,
       count(*) FILTER (test > 0) AS test_users,
       (SELECT count(*) FROM common_users) AS common_users,
       (SELECT count(*) FROM cold_users) AS cold_users
FROM study_users
