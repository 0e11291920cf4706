-- The topic as the lenient parser reads it. A script's zero lies at a multiple of 16, or 6 past one.
SELECT src_partition, src_offset, host_id, arrival_ts, batch_id, outcome = 'noise' AS is_noise,
       is_valid, is_valid AND outcome <> 'valid' AS recovered, strftime(rolled, '%Y-%-m-%d %H:%M:%S') AS row_key,
       '{' || concat_ws(',', <<'"{json_field}":' || integers[{n}]>>,
         strftime(rolled, '"timestamp":"%b %-d, %Y %-I:%M:%S %p"')) || '}' AS doc
FROM (
  SELECT src_partition, src_offset, host_id, arrival_ts, batch_id, outcome,
         list_transform(tokens[1:19], lambda t: array_to_string(list_transform(string_split(t, ''), lambda c:
           if(regexp_full_match(c, '\p{Nd}') AND ord(c) < 65536,
              (ord(c) % 16 - if(ord(c) BETWEEN 2406 AND 3567 OR ord(c) BETWEEN 6470 AND 6479, 6, 0))::TEXT, c)), '')) plain,
         list_transform(plain[1:17], lambda t: if(regexp_full_match(t, '[+-]?\d+'), try_cast(t AS INT), NULL)) integers,
         list_transform(regexp_split_to_array(regexp_extract(plain[18] || ' ' || plain[19],
           '^(\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?)(?:\D|$)', 1), '[- :]'), lambda f: try_cast(f AS INT)) AS fields,
         make_date(fields[1], 1, 1) + to_months(fields[2] - 1) + to_days(fields[3] - 1)
           + to_seconds(fields[4] * 3600 + fields[5] * 60 + fields[6]) AS rolled,
         coalesce(list_count(integers) = 17 AND year(rolled) BETWEEN 1 AND 9999, false) AS is_valid
  FROM topic_outcomes
)
