-- The responses that cannot be used.
SELECT table_name, response_id, reason FROM judged_responses WHERE reason IS NOT NULL
