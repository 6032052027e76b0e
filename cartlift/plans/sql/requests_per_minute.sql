-- Requests per minute and endpoint.
SELECT date_trunc('minute', make_timestamp(epoch_us(ts))) AS window_start, endpoint,
       count(*) AS requests
FROM request_log
GROUP BY 1, 2
