-- Replies with markdown marks removed and white space stripped as Python's strip does (DuckDB).
SELECT reply_id, request_id, attempt, format_type,
  regexp_replace(regexp_replace(translate(reply_text, '*`#_~', ''), '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS clean_text
FROM agent_replies
