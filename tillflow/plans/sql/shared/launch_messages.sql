-- The usable messages of the startup topic.
SELECT * FROM (
    SELECT seq, record->>'mid' AS mid, record->>'uid' AS uid, record->>'appid' AS appid,
        record->>'area' AS area, record->>'os' AS os, record->>'ch' AS ch,
        record->>'type' AS log_type, record->>'vs' AS vs,
        try_cast(regexp_extract(record->>'ts', '^\d{1,13}$') AS BIGINT) AS ts
    FROM json_messages
    WHERE topic = 'startup'
)
WHERE mid IS NOT NULL AND ts IS NOT NULL
