-- Per row, whether anything is attached, and the first file of a blocked kind.
SELECT
    mailbox, uid,
    coalesce(list_contains([lower(n.disposition) FOR n IN nodes], 'attachment'), false)
        AS has_attachments,
    [
        n.filename FOR n IN nodes
        IF NOT lower(coalesce(n.content_type, '')) LIKE 'image/%'
        AND lower(regexp_extract(n.filename, '\.([^.]*)$', 1)) IN (
            'xlsx', 'xls', 'xlsm', 'xlsb', 'ods', 'csv', 'tsv',
            'numbers', 'pdf', 'doc', 'docx', 'zip', 'rar', '7z'
        )
    ][1] AS blocked_file,
    lower(regexp_extract(blocked_file, '\.([^.]*)$', 1)) AS extension
FROM messages
