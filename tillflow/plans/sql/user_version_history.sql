WITH changes AS (
    SELECT *, [login_name, user_level, birthday, gender] AS profile
    FROM user_info
    WHERE id IS NOT NULL
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY id ORDER BY arrived_at, seq)
)
SELECT id, (row_number() OVER history)::INT AS version_no, login_name, user_level, birthday, gender,
    make_timestamp(epoch_us(arrived_at)) AS valid_from, lead(valid_from) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY id ORDER BY arrived_at, seq)
