-- Named files by extension.
WITH files AS (
    SELECT
        mailbox, uid, lower(regexp_extract(node.filename, '\.([^.]*)$', 1)) AS extension,
        lower(coalesce(node.content_type, '')) LIKE 'image/%' AS is_image
    FROM (SELECT DISTINCT mailbox, uid, nodes FROM messages), unnest(nodes) AS each(node)
    WHERE node.filename <> ''
)
SELECT
    extension, count(*) AS files, count(DISTINCT (mailbox, uid)) AS messages,
    count(*) FILTER (is_image) AS image_files,
    count(*) FILTER (NOT is_image AND extension IN (
        'xlsx', 'xls', 'xlsm', 'xlsb', 'ods', 'csv', 'tsv',
        'numbers', 'pdf', 'doc', 'docx', 'zip', 'rar', '7z'
    )) AS blocked_files
FROM files
GROUP BY extension
