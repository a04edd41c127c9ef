-- The messages that were not expunged, with the flag of their latest change.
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
SELECT mailbox, uid, coalesce(changes.seen, mail.seen) AS seen, internal_ts, changed_at
FROM mail LEFT JOIN changes USING (mailbox, uid)
WHERE deleted IS NOT TRUE
