-- Each plain node under each footer rule alone.
WITH texts AS (
    SELECT mailbox, uid, CAST(place - 1 AS INTEGER) AS idx, coalesce(node.text, '') AS text
    FROM (
        SELECT mailbox, uid, unnest(nodes) AS node, generate_subscripts(nodes, 1) AS place
        FROM messages
    )
    WHERE lower(node.content_type) = 'text/plain'
),
cut AS (
    SELECT
        *,
        regexp_replace(text, '(?s)このメールは.*機密.*含まれている.*', '') AS no_disclaimer_ja,
        regexp_replace(text, '(?si)this email.*confidential.*', '') AS no_disclaimer_en,
        regexp_replace(text, '(?s)配信停止.*こちら.*', '') AS no_unsubscribe_ja,
        regexp_replace(text, '(?si)unsubscribe.*', '') AS no_unsubscribe_en
    FROM texts
)
SELECT
    mailbox, uid, idx,
    regexp_replace(
        COLUMNS('^no_'),
        '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
    )
FROM cut
