FROM {{cases_to_events}}
