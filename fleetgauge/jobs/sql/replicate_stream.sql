SELECT capture_id, count(*) AS n_published, count(*) AS n_audited,
       sum(strlen(line))::BIGINT AS bytes_published, sum(strlen(line))::BIGINT AS bytes_audited
FROM collector_lines
GROUP BY capture_id
