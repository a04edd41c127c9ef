-- Each landed message once, with the digest of its bytes.
SELECT DISTINCT mailbox, uid, seen, internal_ts, sha256(raw) AS sha256
FROM raw_mail
