-- All mail that arrived at most three days before the day of the run.
SELECT DISTINCT
    mailbox, uid, seen, internal_ts,
    CAST(
        DATE '2025-10-13' - CAST(make_timestamp(epoch_us(internal_ts)) + INTERVAL 9 HOUR AS DATE)
        AS INTEGER
    ) AS age_days
FROM raw_mail
WHERE age_days <= 3
