SELECT DISTINCT user_id, user_name, type_id, time FROM actions WHERE time IS NOT NULL
