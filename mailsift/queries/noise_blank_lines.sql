-- Each plain node with runs of blank lines shortened.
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
        regexp_replace(text, '(\n\n)\n+', '\1', 'g') AS squeezed,
        regexp_replace(regexp_replace(text, '\r\n?', chr(10), 'g'), '(\n\n)\n+', '\1', 'g')
            AS squeezed_unix
    FROM texts
)
SELECT
    mailbox, uid, idx,
    regexp_replace(
        COLUMNS('^squeezed'),
        '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
    )
FROM cut
