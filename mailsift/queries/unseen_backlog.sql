-- Each mailbox's unread mail at the end of each day, from every message's state on every day.
WITH message_days AS (
    SELECT *, DATE '2025-09-01' + CAST(unnest(range(42)) AS INTEGER) AS day
    FROM (SELECT DISTINCT mailbox, uid, seen, internal_ts FROM raw_mail)
),
states AS (
    SELECT
        m.mailbox, day, internal_ts,
        CAST(make_timestamp(epoch_us(internal_ts)) + INTERVAL 9 HOUR AS DATE) <= day
        AND bool_or(flag_action = 'expunge') IS NOT TRUE
        AND coalesce(
            first(flag_action = 'unseen' ORDER BY changed_at DESC, change_id DESC), NOT seen
        ) AS is_unread
    FROM message_days m
    LEFT JOIN flag_changes c
        ON c.mailbox = m.mailbox AND c.uid = m.uid
        AND flag_action IN ('seen', 'unseen', 'expunge')
        AND CAST(make_timestamp(epoch_us(changed_at)) + INTERVAL 9 HOUR AS DATE) <= day
    GROUP BY m.mailbox, m.uid, day, seen, internal_ts
)
SELECT
    mailbox, day,
    count(*) FILTER (is_unread) AS unread,
    greatest(count(*) FILTER (is_unread) - 20, 0) AS beyond_limit,
    min(internal_ts) FILTER (is_unread) AS oldest_unread
FROM states
GROUP BY mailbox, day
