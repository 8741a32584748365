-- Responses and rejects per ten minutes.
SELECT table_name, time_bucket(INTERVAL 10 MINUTES, fetched_at) AS period_start, count(*) AS responses,
       count(reason) AS rejected, rejected / responses AS reject_share
FROM judged_responses
GROUP BY 1, 2
