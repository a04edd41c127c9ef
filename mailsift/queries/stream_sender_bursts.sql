-- Runs of three or more messages from one address with no pause over 30 minutes.
WITH mail AS (
    SELECT DISTINCT
        mailbox, uid, internal_ts,
        lower(trim(regexp_replace(sender, '(?s)^.*<([^<>]*)>[^<]*$', '\1'), ' ')) AS address
    FROM messages
),
pauses AS (
    SELECT *, epoch_us(internal_ts) - lag(epoch_us(internal_ts)) OVER in_order AS pause
    FROM mail
    WHERE address <> ''
    WINDOW in_order AS (PARTITION BY address ORDER BY internal_ts)
),
bursts AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER so_far AS burst
    FROM pauses
    WINDOW so_far AS (PARTITION BY address ORDER BY internal_ts)
)
SELECT
    address, min(internal_ts) AS first_arrival, max(internal_ts) AS last_arrival,
    count(*) AS messages, count(DISTINCT mailbox) AS mailboxes
FROM bursts
GROUP BY address, burst
HAVING count(*) >= 3
