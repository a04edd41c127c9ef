-- The first read within 24 hours of each message that arrived unread.
SELECT
    m.mailbox, m.uid, internal_ts,
    min(changed_at) AS read_at,
    (epoch_us(min(changed_at)) - epoch_us(internal_ts)) // 1000000 AS wait_seconds,
    min(changed_at) IS NULL AS overdue
FROM raw_mail m
LEFT JOIN flag_changes c
    ON c.mailbox = m.mailbox AND c.uid = m.uid AND flag_action = 'seen'
    AND epoch_us(changed_at) BETWEEN epoch_us(internal_ts) AND epoch_us(internal_ts) + 86400000000
WHERE NOT seen
GROUP BY m.mailbox, m.uid, internal_ts
