SELECT id, login_name, user_level, birthday, gender
FROM (
    SELECT 0 AS live, seq, id, login_name, user_level, birthday, gender FROM user_info
    UNION ALL
    SELECT 1, seq, record->>'id', record->>'login_name', record->>'user_level',
        record->>'birthday', record->>'gender'
    FROM json_messages
    WHERE topic = 'user_info'
)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY live DESC, seq DESC) = 1
