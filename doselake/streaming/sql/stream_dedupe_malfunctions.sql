SELECT * EXCLUDE (loaded_at), make_timestamp(epoch_us(min(loaded_at))) AS first_loaded_at
FROM malfunction_history
GROUP BY ALL
