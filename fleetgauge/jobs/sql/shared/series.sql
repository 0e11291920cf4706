SELECT * FROM latest_samples LEFT JOIN hosts USING (host_id) WHERE host_id IS NOT NULL
