-- Each message's files against the current table of blocked extensions.
WITH files AS (
    SELECT mailbox, uid, unnest(nodes) AS node, generate_subscripts(nodes, 1) AS place
    FROM (SELECT DISTINCT mailbox, uid, nodes FROM messages)
),
blocked AS (
    SELECT mailbox, uid, place, node.filename AS name, lower(term) AS ending, min(rule_id) AS lowest
    FROM files
    JOIN filter_rules ON lower(term) = lower(regexp_extract(node.filename, '\.([^.]*)$', 1))
    WHERE ruleset = 'current' AND kind = 'extension'
        AND lower(term) NOT IN ('', 'jpg', 'jpeg', 'png', 'gif', 'bmp', 'webp')
        AND NOT lower(coalesce(node.content_type, '')) LIKE 'image/%'
    GROUP BY ALL
)
SELECT
    mailbox, uid, arg_min(name, place) AS blocked_file, arg_min(ending, place) AS extension,
    arg_min(lowest, place) AS rule_id, CAST(count(place) AS INTEGER) AS blocked_nodes
FROM (SELECT DISTINCT mailbox, uid FROM messages) LEFT JOIN blocked USING (mailbox, uid)
GROUP BY mailbox, uid
