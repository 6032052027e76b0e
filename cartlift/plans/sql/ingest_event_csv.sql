-- The verdict on each delivered line, and the typed fields of the valid ones.
WITH texts AS (
    SELECT file_name, line_no,
           CASE WHEN suffix(line, chr(13)) THEN left(line, -1) ELSE line END AS text
    FROM event_csv_lines
), fields AS (
    SELECT file_name, line_no,
           [regexp_replace(field, '^"(.*)"$', '\1') FOR field IN string_split(text, ',')] AS f
    FROM texts
    WHERE text NOT IN ('', 'timestamp,visitorid,event,itemid,transactionid')
), numbers AS (
    SELECT *, [CASE WHEN regexp_full_match(field, '[0-9]+') THEN try_cast(field AS BIGINT) END
               FOR field IN f] AS n
    FROM fields
), verdicts AS (
    SELECT *, len(f) = 5 AND n[1] IS NOT NULL AND n[2] IS NOT NULL AND n[4] IS NOT NULL
              AND f[3] IN ('view', 'addtocart', 'transaction')
              AND (f[5] = '' OR n[5] IS NOT NULL) AS is_valid
    FROM numbers
)
SELECT file_name, line_no, is_valid,
       if(is_valid, n[1], NULL) AS "timestamp", if(is_valid, n[2], NULL) AS visitorid,
       if(is_valid, f[3], NULL) AS event, if(is_valid, n[4], NULL) AS itemid,
       if(is_valid, n[5], NULL) AS transactionid
FROM verdicts
