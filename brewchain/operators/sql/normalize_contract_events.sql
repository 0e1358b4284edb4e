-- Flattened, typed contract events (DuckDB).
WITH ev0 AS (
  SELECT DISTINCT ON (run_id, seq) * FROM contract_log ORDER BY run_id, seq
), evf AS (
  SELECT run_id, bool_or(contract_id IS NOT NULL) AS has_id FROM ev0 GROUP BY run_id
), evp AS (
  SELECT ev0.*, evf.has_id, row_number() OVER (PARTITION BY ev0.run_id ORDER BY ev0.seq) AS pos
  FROM ev0 JOIN evf USING (run_id)
), ev AS (
  SELECT run_id, seq, action, logged_at AS ts,
    CASE WHEN has_id THEN CAST(contract_id AS VARCHAR) ELSE CAST(pos AS VARCHAR) END AS contract_id,
    parties[1] AS seller, parties[2] AS buyer,
    CAST(start_round AS DOUBLE) AS start_round, CAST("length" AS DOUBLE) AS "length",
    CAST(amount AS DOUBLE) AS amount, contract_type, lower(contract_type) AS type_norm,
    CAST(fine AS DOUBLE) AS fine, CAST(price_per_unit AS DOUBLE) AS price_per_unit, event_round
  FROM evp
)
SELECT * FROM ev
