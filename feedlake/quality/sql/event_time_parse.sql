SELECT pipeline_name, page_no, pos, event_time FROM timed_inputs WHERE origin = 'feed'
