-- Total and mean latency of the timed requests.
-- uses: timed_requests
SELECT count(*) AS requests, coalesce(sum(latency_s), 0) AS latency_sum_s,
       avg(latency_s) AS mean_latency_s
FROM timed_requests
