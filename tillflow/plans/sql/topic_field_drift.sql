WITH usable AS (
    SELECT topic, record, make_timestamp(epoch_us(arrived_at))::DATE AS dt,
        count(*) OVER (PARTITION BY topic, dt) AS total
    FROM json_messages
    WHERE record IS NOT NULL
), members AS (
    SELECT *, lower(json_type(record->field_name)) AS type
    FROM (SELECT *, unnest(json_keys(record)) AS field_name FROM usable)
)
SELECT topic, dt, field_name,
    CASE WHEN type = 'varchar' THEN 'string'
        WHEN type IN ('bigint', 'ubigint', 'double') THEN 'number' ELSE type END AS kind,
    count(*) AS messages, messages / total AS share,
    dt = min(dt) OVER (PARTITION BY topic, field_name, kind) AS is_new
FROM members
GROUP BY topic, dt, field_name, kind, total
