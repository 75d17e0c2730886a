SELECT DISTINCT session_id, model_id, user_name, started_at, last_command, last_command_at
FROM model_sessions
