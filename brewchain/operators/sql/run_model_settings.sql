-- Model settings per run and role (DuckDB).
SELECT run_id, role, api_type, model, temperature, max_tokens, CAST(coalesce(length(system_prompt), 0) AS BIGINT) AS prompt_chars
FROM run_models
