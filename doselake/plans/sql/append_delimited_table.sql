SELECT nullif(regexp_replace(COLUMNS(* EXCLUDE (loaded_at)), '^[\x00- ]+|[\x00- ]+$', '', 'g'), '')
FROM config_history
