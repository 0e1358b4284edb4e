-- Counter-file totals with every model call merged in, per provider and model (DuckDB).
WITH stored AS (
  SELECT CASE WHEN strpos(counter_key, ':') > 0 THEN split_part(counter_key, ':', 1) ELSE counter_key END AS api_type,
    CASE WHEN strpos(counter_key, ':') > 0 THEN substr(counter_key, strpos(counter_key, ':') + 1) END AS model,
    sum(coalesce(prompt_tokens, input_tokens, 0)) AS p, sum(coalesce(completion_tokens, output_tokens, 0)) AS c
  FROM token_counters GROUP BY 1, 2
), batch AS (
  SELECT api_type, model, sum(coalesce(prompt_tokens, input_tokens, 0)) AS p, sum(coalesce(completion_tokens, output_tokens, 0)) AS c
  FROM (SELECT DISTINCT ON (call_id) * FROM model_calls ORDER BY call_id) GROUP BY api_type, model
)
SELECT coalesce(s.api_type, b.api_type) AS api_type, coalesce(s.model, b.model) AS model,
  CAST(coalesce(s.p, 0) + coalesce(b.p, 0) AS BIGINT) AS prompt_tokens,
  CAST(coalesce(s.c, 0) + coalesce(b.c, 0) AS BIGINT) AS completion_tokens
FROM stored s FULL OUTER JOIN batch b ON s.api_type IS NOT DISTINCT FROM b.api_type AND s.model IS NOT DISTINCT FROM b.model
