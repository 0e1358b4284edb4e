-- Display numbers of each run's contracts (DuckDB).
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
),
cf AS (
  SELECT run_id, bool_or(upper(action) = 'CREATED') AS hc FROM ev GROUP BY run_id
), cdirect AS (
  SELECT ev.* FROM ev JOIN cf USING (run_id) WHERE cf.hc AND upper(ev.action) = 'CREATED'
), cfold AS (
  SELECT ev.run_id, ev.contract_id, min(ev.seq) AS seq,
    arg_min(action, seq) FILTER (WHERE action IS NOT NULL) AS action,
    arg_min(seller, seq) FILTER (WHERE seller IS NOT NULL) AS seller,
    arg_min(buyer, seq) FILTER (WHERE buyer IS NOT NULL) AS buyer,
    arg_min(start_round, seq) FILTER (WHERE start_round IS NOT NULL) AS start_round,
    arg_min("length", seq) FILTER (WHERE "length" IS NOT NULL) AS "length",
    arg_min(amount, seq) FILTER (WHERE amount IS NOT NULL) AS amount,
    arg_min(contract_type, seq) FILTER (WHERE contract_type IS NOT NULL) AS contract_type,
    arg_min(type_norm, seq) FILTER (WHERE type_norm IS NOT NULL) AS type_norm,
    arg_min(fine, seq) FILTER (WHERE fine IS NOT NULL) AS fine,
    arg_min(price_per_unit, seq) FILTER (WHERE price_per_unit IS NOT NULL) AS price_per_unit
  FROM ev JOIN cf USING (run_id) WHERE NOT cf.hc GROUP BY ev.run_id, ev.contract_id
), created AS (
  SELECT run_id, seq, contract_id, action, seller, buyer, start_round, "length", amount, contract_type, type_norm,
    fine, price_per_unit, start_round + "length" - 1 AS planned_end_round,
    CASE WHEN coalesce(seller, '') <> '' AND coalesce(buyer, '') <> '' THEN seller || '→' || buyer ELSE 'Unknown' END AS direction
  FROM (
    SELECT run_id, seq, contract_id, action, seller, buyer, start_round, "length", amount, contract_type, type_norm, fine, price_per_unit FROM cdirect
    UNION ALL
    SELECT run_id, seq, contract_id, action, seller, buyer, start_round, "length", amount, contract_type, type_norm, fine, price_per_unit FROM cfold
  )
), eligible AS (
  SELECT run_id, seq, contract_id, seller, buyer, start_round, planned_end_round, type_norm FROM created
  WHERE seller IS NOT NULL AND buyer IS NOT NULL AND start_round IS NOT NULL AND planned_end_round IS NOT NULL
    AND type_norm IN ('fixed', 'flexible')
),
ordinals AS (
  SELECT run_id, contract_id,
    row_number() OVER (PARTITION BY run_id ORDER BY num IS NULL, num, contract_id) AS ordinal
  FROM (
    SELECT DISTINCT run_id, contract_id,
      CASE WHEN regexp_matches(trim(contract_id), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(trim(contract_id) AS DOUBLE) END AS num
    FROM created WHERE start_round IS NOT NULL AND planned_end_round IS NOT NULL AND contract_id IS NOT NULL
  )
)
SELECT * FROM ordinals
