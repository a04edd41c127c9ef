-- Each HTML node as text with its line and paragraph breaks.
WITH texts AS (
    SELECT mailbox, uid, CAST(place - 1 AS INTEGER) AS idx, coalesce(node.text, '') AS text
    FROM (
        SELECT mailbox, uid, unnest(nodes) AS node, generate_subscripts(nodes, 1) AS place
        FROM messages
    )
    WHERE lower(node.content_type) = 'text/html'
),
steps AS (
    SELECT
        *,
        regexp_replace(text, '(?si)<script[^>]*>.*?</script>|<style[^>]*>.*?</style>', '', 'g')
            AS shown,
        regexp_replace(shown, '(?i)<br[\t-\r\x1c-\x1f\x85\pZ]*/?>', chr(10), 'g') AS lines,
        regexp_replace(lines, '(?i)</p[\t-\r\x1c-\x1f\x85\pZ]*>', repeat(chr(10), 2), 'g')
            AS paragraphs,
        regexp_replace(regexp_replace(paragraphs, '<[^>]*>', '', 'g'), '(\n\n)\n+', '\1', 'g')
            AS layout_text
    FROM texts
)
SELECT
    mailbox, uid, idx,
    regexp_replace(
        COLUMNS('layout_text'),
        '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
    )
FROM steps
