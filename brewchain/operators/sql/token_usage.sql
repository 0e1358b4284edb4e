-- Calls and tokens per provider and model (DuckDB).
SELECT api_type, model, api_type || ':' || model AS counter_key, count(DISTINCT call_id) AS calls,
  CAST(sum(coalesce(prompt_tokens, input_tokens, 0)) AS BIGINT) AS prompt_tokens,
  CAST(sum(coalesce(completion_tokens, output_tokens, 0)) AS BIGINT) AS completion_tokens
FROM (SELECT DISTINCT ON (call_id) * FROM model_calls ORDER BY call_id)
GROUP BY api_type, model
