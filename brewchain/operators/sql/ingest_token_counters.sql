-- Token totals per provider and model over counter files (DuckDB).
SELECT CASE WHEN strpos(counter_key, ':') > 0 THEN split_part(counter_key, ':', 1) ELSE counter_key END AS api_type,
  CASE WHEN strpos(counter_key, ':') > 0 THEN substr(counter_key, strpos(counter_key, ':') + 1) END AS model,
  CAST(sum(coalesce(prompt_tokens, input_tokens, 0)) AS BIGINT) AS prompt_tokens,
  CAST(sum(coalesce(completion_tokens, output_tokens, 0)) AS BIGINT) AS completion_tokens,
  count(DISTINCT file_path) AS files
FROM token_counters GROUP BY 1, 2
