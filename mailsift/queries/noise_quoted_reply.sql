-- Each plain node without its quoted lines, and without the reply header as well.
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
        CAST(len(regexp_extract_all(text, '(?m)^[\t-\r\x1c-\x1f\x85\pZ]*>')) AS INTEGER)
            AS quoted_lines,
        regexp_replace(text, '(?m)^[\t-\r\x1c-\x1f\x85\pZ]*>.*', '', 'g') AS unquoted,
        regexp_replace(unquoted, '(?si)\non .* wrote:[\t-\r\x1c-\x1f\x85\pZ]*$', '') AS own_text
    FROM texts
)
SELECT
    mailbox, uid, idx, quoted_lines,
    regexp_replace(
        COLUMNS('unquoted|own_text'),
        '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
    )
FROM cut
