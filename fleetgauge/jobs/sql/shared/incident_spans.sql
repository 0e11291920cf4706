SELECT *, if(ended_ts >= started_ts, ended_ts, started_ts + INTERVAL 60 SECOND) AS end_ts FROM incidents
