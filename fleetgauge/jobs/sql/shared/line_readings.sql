-- How the strict parser reads each distinct line of the topic and of the captures.
SELECT line, tokens, len(tokens)::INT AS n_tokens, ts, <<numbers[{n}] AS {column}>>,
       CASE WHEN line IS NULL THEN 'null_value'
            WHEN regexp_full_match(text, '[A-Za-z]*') THEN 'noise'
            WHEN len(tokens) < 19 THEN 'too_few_tokens'
            WHEN list_count(numbers) < 17 THEN 'bad_int'
            WHEN ts IS NULL THEN 'bad_timestamp'
            ELSE 'valid' END AS outcome,
       list_position(numbers, NULL)::INT AS bad_token
FROM (
  SELECT line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text,
         regexp_split_to_array(text, '[ \t\n\x0B\f\r]+') AS tokens,
         list_transform(tokens[1:17], lambda t: if(regexp_full_match(t, '[+-]?\d+'), try_cast(t AS INT), NULL)) numbers,
         tokens[18] || ' ' || tokens[19] AS stamp,
         if(regexp_full_match(stamp, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?') AND stamp NOT LIKE '0000%',
            timezone('UTC', try_strptime(stamp, '%Y-%m-%d %H:%M:%S')), NULL) AS ts
  FROM (SELECT line FROM topic_lines UNION SELECT line FROM collector_lines)
)
