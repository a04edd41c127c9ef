-- Unread mail that arrived on or after 2025-10-01, office time.
SELECT DISTINCT
    mailbox, uid, internal_ts,
    CAST(make_timestamp(epoch_us(internal_ts)) + INTERVAL 9 HOUR AS DATE) AS arrival_day,
    octet_length(raw) AS size_bytes
FROM raw_mail
WHERE NOT seen AND arrival_day >= DATE '2025-10-01'
