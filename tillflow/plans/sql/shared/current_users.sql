-- The newest version of each user.
SELECT * FROM user_info
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
