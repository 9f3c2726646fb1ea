SELECT disaster_number, pw_number, count(DISTINCT pwNumber) AS worksheets, count(*) AS records,
       arg_max(pwNumber, ingest_seq) AS surviving_pw_number
FROM ({{clean_feed_records}}) JOIN feed_records USING (ingest_seq)
WHERE is_valid
GROUP BY disaster_number, pw_number
HAVING worksheets > 1
