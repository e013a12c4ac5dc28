-- The distinct times of each doser's faults.
SELECT DISTINCT line_number, doser, logged_at AS fault_at FROM timed_messages WHERE type = 'FAULT'
