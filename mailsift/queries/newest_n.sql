-- Each mailbox's 20 highest uids, and how many of its messages lie beyond them.
SELECT
    mailbox, uid,
    CAST(row_number() OVER (PARTITION BY mailbox ORDER BY uid DESC) AS INTEGER) AS position,
    seen, internal_ts,
    greatest(count(*) OVER (PARTITION BY mailbox) - 20, 0) AS left_out
FROM (SELECT DISTINCT mailbox, uid, seen, internal_ts FROM raw_mail)
QUALIFY position <= 20
