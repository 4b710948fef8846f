-- Each topic message with its record, which is null unless the payload is one JSON object.
SELECT seq, arrived_at, topic,
    if(json_type(try_cast(payload AS JSON)) = 'OBJECT', payload, NULL) AS record
FROM topic_messages
