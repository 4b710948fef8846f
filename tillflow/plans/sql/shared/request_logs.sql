-- Each collector request with its log, which is null unless it is one JSON object.
SELECT * EXCLUDE (text), if(json_type(try_cast(text AS JSON)) = 'OBJECT', text, NULL) AS log
FROM (
    SELECT * EXCLUDE (field),
        if(regexp_full_match(field, '([^%]|%[0-9A-Fa-f]{2})*'),
            try(url_decode(replace(field[5:], '+', ' '))), NULL) AS text
    FROM (
        SELECT *,
            list_filter(split(body, '&'), lambda f: split_part(f, '=', 1) = 'log')[1] AS field
        FROM log_requests
    )
)
