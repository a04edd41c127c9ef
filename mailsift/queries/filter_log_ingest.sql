-- The lines of the decision log per mailbox, day, outcome and keyword.
WITH lines AS (
    SELECT DISTINCT
        line_id, mailbox, log_line[2:20] AS written, log_line[23:] AS message,
        regexp_matches(log_line, '^\[.{19}\] ')
            AND CAST(TRY_CAST(written AS TIMESTAMP) AS VARCHAR) = written AS timed,
        CASE
            WHEN timed AND message LIKE '除外: attachment (file=%)' THEN 'attachment'
            WHEN timed AND message LIKE '除外: keyword (hit=%)' THEN 'keyword'
            WHEN timed AND message LIKE '通過: 案件メール (subject="%")' THEN 'pass'
            ELSE 'unparsed'
        END AS outcome
    FROM filter_log
)
SELECT
    mailbox, if(outcome = 'unparsed', '', written[:10]) AS day, outcome,
    if(outcome = 'keyword', message[length('除外: keyword (hit=') + 1:-2], '') AS keyword,
    count(*) AS lines
FROM lines
GROUP BY ALL
