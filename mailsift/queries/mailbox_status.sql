-- What has landed for each mailbox.
SELECT
    mailbox,
    count(DISTINCT uid) AS messages,
    count(DISTINCT uid) FILTER (NOT seen) AS unseen,
    count(DISTINCT uid) FILTER (raw IS NULL) AS failed_fetches,
    count(*) - count(DISTINCT uid) AS repeated_rows,
    max(uid) AS highest_uid,
    max(internal_ts) AS last_arrival
FROM raw_mail
GROUP BY mailbox
