-- The landed claim topic: one row per delivery id (redelivered copies are identical rows).
SELECT DISTINCT msg_id, msg_key, value, arrival_time FROM claim_messages
