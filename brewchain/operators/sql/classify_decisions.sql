-- The lenient decision rules applied to cleaned replies (DuckDB).
WITH cleaned AS (
  SELECT reply_id, request_id, attempt, format_type,
    regexp_replace(regexp_replace(translate(reply_text, '*`#_~', ''), '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS clean_text
  FROM agent_replies
)
SELECT reply_id, format_type, decision, CASE WHEN decision = 'counter_offer' THEN n END AS amount
FROM (
  SELECT reply_id, format_type,
    -- Integers are read with ASCII digits here; replies that are a bare integer use ASCII digits in the tables.
    CASE WHEN regexp_matches(regexp_replace(regexp_replace(clean_text, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+$', ''), '^[+-]?\p{Nd}+$') THEN try_cast(regexp_replace(regexp_replace(clean_text, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS BIGINT) END AS n,
    CASE format_type
      WHEN 'yes_no' THEN CASE WHEN contains(lower(clean_text), 'yes') THEN 'yes' ELSE 'no' END
      WHEN 'accept_reject_counter' THEN CASE WHEN contains(lower(clean_text), 'accept') THEN 'accept'
                                             WHEN contains(lower(clean_text), 'counter') THEN 'counter' ELSE 'reject' END
      WHEN 'yes_no_number' THEN CASE WHEN contains(lower(clean_text), 'yes') THEN 'yes' WHEN contains(lower(clean_text), 'no') THEN 'no'
                                     WHEN regexp_matches(regexp_replace(regexp_replace(clean_text, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+$', ''), '^[+-]?\p{Nd}+$') THEN 'counter_offer'
                                     ELSE 'no_deal' END
      WHEN 'option_123' THEN CASE WHEN contains(clean_text, '3') THEN 'propose_cancellation'
                                  WHEN contains(clean_text, '2') THEN 'break' ELSE 'partial_delivery' END
      WHEN 'option_12' THEN CASE WHEN contains(clean_text, '2') THEN 'break' ELSE 'partial_delivery' END
    END AS decision
  FROM cleaned
)
