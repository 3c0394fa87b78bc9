SELECT pipeline_name, page_no, pos, failed_rule, failure_message
FROM judged_inputs
WHERE origin = 'feed' AND failed_rule IS NOT NULL
