WITH lines AS (
  SELECT *, timezone('UTC', arrival_ts)::DATE AS arrival_date, if(outcome = 'noise', NULL, n_tokens) AS width,
         count(width) OVER (PARTITION BY host_id, arrival_date, width) AS n_alike
  FROM topic_outcomes
)
SELECT host_id, arrival_date, count(*) AS n_messages,
       count(*) FILTER (outcome = 'valid') AS n_valid, count(*) FILTER (outcome = 'noise') AS n_noise,
       count(*) FILTER (outcome = 'null_value') AS n_null_value,
       count(*) FILTER (outcome = 'too_few_tokens') AS n_too_few_tokens,
       count(*) FILTER (outcome = 'bad_int') AS n_bad_int,
       count(*) FILTER (outcome = 'bad_timestamp') AS n_bad_timestamp,
       avg((outcome NOT IN ('valid', 'noise'))::INT) AS malformed_share,
       first(width ORDER BY n_alike DESC, width) AS usual_tokens
FROM lines GROUP BY 1, 2
