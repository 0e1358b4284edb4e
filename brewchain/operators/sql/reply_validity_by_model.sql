-- Reply validity per provider, model and format (DuckDB).
WITH cleaned AS (
  SELECT reply_id, request_id, attempt, format_type,
    regexp_replace(regexp_replace(translate(reply_text, '*`#_~', ''), '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS clean_text
  FROM agent_replies
),
vx AS (
  SELECT *, lower(clean_text) AS lt,
    len(regexp_extract_all(clean_text, '\p{Nd}+')) AS runs,
    nullif(regexp_extract(clean_text, '(\p{Nd}+)', 1), '') AS first_run,
    string_split(clean_text, ',') AS parts
  FROM cleaned
), vf AS (
  SELECT *, contains(lt, 'yes') AS y, contains(lt, 'no') AS n, runs > 0 AS d,
    contains(clean_text, '1') AS d1, contains(clean_text, '2') AS d2, contains(clean_text, '3') AS d3,
    contains(lt, 'one') OR contains(lt, 'first') AS w1, contains(lt, 'two') OR contains(lt, 'second') AS w2,
    contains(lt, 'three') OR contains(lt, 'third') AS w3,
    contains(lt, 'accept') AS acc, contains(lt, 'reject') AS rej, contains(lt, 'counter') AS cnt,
    NOT contains(clean_text, chr(10)) AND len(parts) = 4
      AND lower(regexp_replace(regexp_replace(parts[1], '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+$', '')) IN ('fixed', 'flexible')
      AND regexp_matches(regexp_replace(regexp_replace(parts[2], '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+$', ''), '^[+-]?\p{Nd}+$')
      AND regexp_matches(regexp_replace(regexp_replace(parts[3], '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+$', ''), '^[+-]?\p{Nd}+$')
      AND regexp_matches(regexp_replace(regexp_replace(parts[4], '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+$', ''), '^[+-]?((\p{Nd}+(\.\p{Nd}*)?|\.\p{Nd}+)([eE][+-]?\p{Nd}+)?|(?i:inf|infinity|nan))$') AS contract_ok
  FROM vx
), validated AS (
  SELECT reply_id, format_type, answer, answer IS NOT NULL AS valid,
    coalesce((format_type = 'number' OR (format_type = 'yes_no_number' AND d AND NOT y AND NOT n)) AND runs > 1, false) AS several_numbers
  FROM (
    SELECT *, CASE format_type
      WHEN 'number' THEN first_run
      WHEN 'yes_no' THEN CASE WHEN y AND NOT n THEN 'yes' WHEN n AND NOT y THEN 'no' END
      WHEN 'yes_no_number' THEN CASE WHEN y AND NOT n AND NOT d THEN 'yes' WHEN n AND NOT y AND NOT d THEN 'no'
                                     WHEN d AND NOT y AND NOT n THEN first_run END
      WHEN 'contract' THEN CASE WHEN contract_ok THEN clean_text END
      WHEN 'option_123' THEN CASE WHEN d1 AND NOT d2 AND NOT d3 THEN '1' WHEN d2 AND NOT d1 AND NOT d3 THEN '2'
                                  WHEN d3 AND NOT d1 AND NOT d2 THEN '3' WHEN w1 THEN '1' WHEN w2 THEN '2' WHEN w3 THEN '3' END
      WHEN 'option_12' THEN CASE WHEN d1 AND NOT d2 THEN '1' WHEN d2 AND NOT d1 THEN '2' WHEN w1 THEN '1' WHEN w2 THEN '2' END
      WHEN 'accept_reject_counter' THEN CASE WHEN acc AND NOT rej AND NOT cnt THEN 'accept'
                                             WHEN rej AND NOT acc AND NOT cnt THEN 'reject' WHEN cnt THEN 'counter' END
      WHEN 'raw' THEN nullif(clean_text, '')
    END AS answer FROM vf
  )
), resolved AS (
  SELECT a.request_id,
    arg_min(a.run_id, a.attempt) AS run_id, arg_min(a.company, a.attempt) AS company, arg_min(v.format_type, a.attempt) AS format_type,
    count(*) FILTER (WHERE a.attempt BETWEEN 1 AND 2) AS attempts_seen,
    coalesce(min(a.attempt) FILTER (WHERE a.attempt BETWEEN 1 AND 2 AND v.valid), count(*) FILTER (WHERE a.attempt BETWEEN 1 AND 2)) AS attempts_used,
    arg_min(v.answer, a.attempt) FILTER (WHERE a.attempt BETWEEN 1 AND 2 AND v.valid) AS answer
  FROM agent_replies a JOIN validated v USING (reply_id)
  GROUP BY a.request_id
)
SELECT s.api_type, s.model, r.format_type, count(*) AS requests,
  count(*) FILTER (WHERE r.answer IS NOT NULL AND r.attempts_used = 1) AS first_try_valid,
  count(*) FILTER (WHERE r.answer IS NOT NULL AND r.attempts_used = 2) AS rescued,
  count(*) FILTER (WHERE r.answer IS NULL) AS failed,
  (count(*) FILTER (WHERE r.answer IS NOT NULL AND r.attempts_used IN (1, 2))) / count(*) AS valid_share
FROM resolved r JOIN run_models s ON s.run_id = r.run_id AND lower(s.role) = lower(r.company)
GROUP BY s.api_type, s.model, r.format_type
