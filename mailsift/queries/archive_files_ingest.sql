-- Each archived file as current, superseded or invalid, with the message in it.
WITH files AS (
    SELECT *, regexp_extract(
        content,
        '^UID: (\d{1,18})\nDate: (.{19})\nFrom: (.*)\nSubject: (.*)\n'
            || 'Attachments: (True|False)\n-{60}\n((?s).*?)\n?$',
        ['uid', 'written', 'sender', 'subject', 'flag', 'body']
    ) AS part
    FROM archive_files
),
valid AS (
    SELECT
        mailbox, file_name,
        row_number() OVER (
            PARTITION BY mailbox, TRY_CAST(part.uid AS BIGINT)
            ORDER BY modified_at DESC, file_name DESC
        ) AS age,
        TRY_CAST(part.uid AS BIGINT) AS uid, TRY_CAST(part.written AS TIMESTAMP) AS sent_at,
        part.sender, part.subject, part.flag = 'True' AS has_attachments, part.body
    FROM files
    WHERE regexp_full_match(file_name, '\d{8}_\d{6}_UID\d+\.txt')
        AND CAST(TRY_CAST(part.written AS TIMESTAMP) AS VARCHAR) = part.written
)
SELECT
    mailbox, file_name,
    CASE WHEN age = 1 THEN 'current' WHEN age > 1 THEN 'superseded' ELSE 'invalid' END AS status,
    uid, sent_at, sender, subject, has_attachments, body
FROM archive_files LEFT JOIN valid USING (mailbox, file_name)
