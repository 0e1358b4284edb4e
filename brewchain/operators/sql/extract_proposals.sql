-- Contract proposals parsed into typed fields (DuckDB).
WITH cleaned AS (
  SELECT reply_id, request_id, attempt, format_type,
    regexp_replace(regexp_replace(translate(reply_text, '*`#_~', ''), '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS clean_text
  FROM agent_replies
)
SELECT reply_id, status,
  CASE WHEN status = 'ok' THEN lower(regexp_replace(regexp_replace(parts[1], '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+$', '')) END AS contract_type,
  CASE WHEN status = 'ok' THEN try_cast(regexp_replace(regexp_replace(parts[2], '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS BIGINT) END AS amount,
  CASE WHEN status = 'ok' THEN try_cast(regexp_replace(regexp_replace(parts[3], '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS BIGINT) END AS "length",
  CASE WHEN status = 'ok' THEN try_cast(regexp_replace(regexp_replace(parts[4], '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS DOUBLE) END AS fine
FROM (
  SELECT reply_id, parts,
    CASE WHEN len(parts) <> 4 THEN 'wrong_field_count'
         WHEN NOT (regexp_matches(regexp_replace(regexp_replace(parts[2], '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+$', ''), '^[+-]?\p{Nd}+$') AND regexp_matches(regexp_replace(regexp_replace(parts[3], '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+$', ''), '^[+-]?\p{Nd}+$')
                   AND regexp_matches(regexp_replace(regexp_replace(parts[4], '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+$', ''), '^[+-]?((\p{Nd}+(\.\p{Nd}*)?|\.\p{Nd}+)([eE][+-]?\p{Nd}+)?|(?i:inf|infinity|nan))$'))
           THEN 'bad_number'
         WHEN lower(regexp_replace(regexp_replace(parts[1], '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+$', '')) NOT IN ('fixed', 'flexible') THEN 'unknown_type'
         ELSE 'ok' END AS status
  FROM (SELECT reply_id, string_split(clean_text, ',') AS parts FROM cleaned WHERE format_type = 'contract')
)
