SELECT c.*, r.* EXCLUDE (line) FROM (SELECT DISTINCT * FROM collector_lines) c JOIN line_readings r USING (line)
