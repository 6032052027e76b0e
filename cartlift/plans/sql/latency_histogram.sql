-- Timed requests at or below each bound.
-- uses: timed_requests
SELECT upper_bound, (SELECT count(*) FROM timed_requests WHERE latency_s <= seconds) AS requests
FROM (VALUES ('0.1', 0.1), ('0.5', 0.5), ('1.0', 1), ('3.0', 3), ('5.0', 5), ('10.0', 10),
             ('+Inf', 'Infinity'::DOUBLE)) t(upper_bound, seconds)
