-- Each plain node cut at its signature, and at a ruler as well.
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
        regexp_replace(text, '(?s)\n-{2,}[\t-\r\x1c-\x1f\x85\pZ]*\n.*', '')
            AS without_signature,
        regexp_replace(without_signature, '(?s)\n===.*', '') AS without_ruler
    FROM texts
)
SELECT
    mailbox, uid, idx,
    regexp_replace(
        COLUMNS('^without_'),
        '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
    )
FROM cut
