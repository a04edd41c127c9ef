-- Each mailbox's unread, read and deleted messages after all changes.
WITH mail AS (SELECT DISTINCT mailbox, uid, seen, internal_ts FROM raw_mail),
changes AS (
    SELECT
        mailbox, uid,
        bool_or(flag_action = 'expunge') AS deleted,
        first(flag_action = 'seen' ORDER BY changed_at DESC, change_id DESC) AS seen,
        max(changed_at) AS changed_at
    FROM flag_changes
    WHERE flag_action IN ('seen', 'unseen', 'expunge')
    GROUP BY mailbox, uid
)
SELECT
    mailbox,
    count(*) FILTER (deleted IS NOT TRUE AND NOT coalesce(changes.seen, mail.seen)) AS unread_count,
    count(*) FILTER (deleted IS NOT TRUE AND coalesce(changes.seen, mail.seen)) AS read_count,
    count(*) FILTER (deleted) AS deleted_count
FROM mail LEFT JOIN changes USING (mailbox, uid)
GROUP BY mailbox
