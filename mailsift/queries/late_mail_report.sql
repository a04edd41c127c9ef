-- Per message day, the mail that arrived on other days.
WITH mail AS (
    SELECT DISTINCT
        mailbox, uid, date_trunc('second', sent_at) AS sent,
        date_trunc('second', make_timestamp(epoch_us(internal_ts)) + INTERVAL 9 HOUR) AS arrived,
        CAST(coalesce(sent, arrived) AS DATE) AS day
    FROM messages
)
SELECT
    day, count(*) AS messages, count(*) - count(sent) AS undated,
    count(*) FILTER (CAST(arrived AS DATE) > day) AS late,
    count(*) FILTER (CAST(arrived AS DATE) < day) AS early,
    CAST(max(arrived) AS DATE) AS last_arrival_day,
    max(date_diff('second', sent, arrived)) AS max_delay_seconds
FROM mail
GROUP BY day
