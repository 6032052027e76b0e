-- The answered requests for a blended list.
SELECT make_timestamp(epoch_us(ts)) AS ts, latency_s
FROM request_log
WHERE endpoint = '/recommendations' AND isfinite(latency_s)
