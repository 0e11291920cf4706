-- The metrics topic as text. Bytes that are not UTF-8 are replaced piece by piece, where a piece
-- is a character, the start of one that is cut off, or a stray byte.
SELECT * EXCLUDE (texts), texts[1] AS key_text, texts[2] AS line,
       floor(epoch_us(arrival_ts) / 2000000)::BIGINT AS batch_id
FROM (
  SELECT *, list_transform([msg_key, msg_value], lambda raw: coalesce(try(decode(raw)), array_to_string(
    list_transform(
      regexp_extract_all(hex(raw),
        '(?:F0[9AB]|F[1-3][89AB]|F48).(?:[89AB].){0,2}|(?:E0[AB]|E[1-9ABCEF][89AB]|ED[89]).(?:[89AB].)?'
        || '|(?:C[2-9A-F]|D.)[89AB].|..'),
      lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), ''))) AS texts
  FROM topic_messages WHERE topic = 'vmstat'
)
