-- Goods in transit, arriving the round after shipment (DuckDB).
WITH t AS (
  SELECT DISTINCT ON (run_id, seq) * FROM trade_log ORDER BY run_id, seq
), x AS (
  SELECT *,
    CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.beer_amount') END AS k1,
    CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.quantity') END AS k2,
    CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.qty') END AS k3,
    CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.units') END AS k4,
    CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.volume') END AS k5,
    CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.amount') END AS k6,
    CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.order_type') END AS h1,
    CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.delivery_type') END AS h2,
    CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.contract_type') END AS h3,
    CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.kind') END AS h4,
    CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.subtype') END AS h5,
    CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.reason') END AS h6,
    CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.is_backlog') END AS isb
  FROM t
), n AS (
  SELECT *,
    CASE WHEN regexp_matches(trim(k1), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(trim(k1) AS DOUBLE) END AS q1,
    CASE WHEN regexp_matches(trim(k2), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(trim(k2) AS DOUBLE) END AS q2,
    CASE WHEN regexp_matches(trim(k3), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(trim(k3) AS DOUBLE) END AS q3,
    CASE WHEN regexp_matches(trim(k4), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(trim(k4) AS DOUBLE) END AS q4,
    CASE WHEN regexp_matches(trim(k5), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(trim(k5) AS DOUBLE) END AS q5,
    CASE WHEN regexp_matches(trim(k6), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(trim(k6) AS DOUBLE) END AS q6,
    coalesce(
      CASE lower(h1) WHEN 'fixed' THEN 'fixed' WHEN 'flexible' THEN 'flexible' WHEN 'backlog' THEN 'backlog'
        WHEN 'on_spot' THEN 'on_spot' WHEN 'on-spot' THEN 'on_spot' WHEN 'one_time' THEN 'on_spot' WHEN 'one-time' THEN 'on_spot' END,
      CASE lower(h2) WHEN 'fixed' THEN 'fixed' WHEN 'flexible' THEN 'flexible' WHEN 'backlog' THEN 'backlog'
        WHEN 'on_spot' THEN 'on_spot' WHEN 'on-spot' THEN 'on_spot' WHEN 'one_time' THEN 'on_spot' WHEN 'one-time' THEN 'on_spot' END,
      CASE lower(h3) WHEN 'fixed' THEN 'fixed' WHEN 'flexible' THEN 'flexible' WHEN 'backlog' THEN 'backlog'
        WHEN 'on_spot' THEN 'on_spot' WHEN 'on-spot' THEN 'on_spot' WHEN 'one_time' THEN 'on_spot' WHEN 'one-time' THEN 'on_spot' END,
      CASE lower(h4) WHEN 'fixed' THEN 'fixed' WHEN 'flexible' THEN 'flexible' WHEN 'backlog' THEN 'backlog'
        WHEN 'on_spot' THEN 'on_spot' WHEN 'on-spot' THEN 'on_spot' WHEN 'one_time' THEN 'on_spot' WHEN 'one-time' THEN 'on_spot' END,
      CASE lower(h5) WHEN 'fixed' THEN 'fixed' WHEN 'flexible' THEN 'flexible' WHEN 'backlog' THEN 'backlog'
        WHEN 'on_spot' THEN 'on_spot' WHEN 'on-spot' THEN 'on_spot' WHEN 'one_time' THEN 'on_spot' WHEN 'one-time' THEN 'on_spot' END,
      CASE lower(h6) WHEN 'fixed' THEN 'fixed' WHEN 'flexible' THEN 'flexible' WHEN 'backlog' THEN 'backlog'
        WHEN 'on_spot' THEN 'on_spot' WHEN 'on-spot' THEN 'on_spot' WHEN 'one_time' THEN 'on_spot' WHEN 'one-time' THEN 'on_spot' END
    ) AS hint
  FROM x
), f AS (
  SELECT run_id, bool_or(beer IS NOT NULL) AS hb,
    bool_or(q1 IS NOT NULL) AS h1, bool_or(q2 IS NOT NULL) AS h2, bool_or(q3 IS NOT NULL) AS h3,
    bool_or(q4 IS NOT NULL) AS h4, bool_or(q5 IS NOT NULL) AS h5, bool_or(q6 IS NOT NULL) AS h6
  FROM n GROUP BY run_id
),
tx AS (
SELECT n.run_id, n.seq, n."round", n.from_party, n.to_party, n.q1, n.q2, n.q3, n.q4, n.q5, n.q6,
  CASE WHEN f.hb THEN coalesce(CAST(n.beer AS DOUBLE), q1, q2, q3, q4, q5, q6)
       WHEN f.h1 THEN q1 WHEN f.h2 THEN q2 WHEN f.h3 THEN q3 WHEN f.h4 THEN q4 WHEN f.h5 THEN q5 WHEN f.h6 THEN q6 END AS qty,
  n.money, n.type, n.logged_at AS ts,
  CASE
    WHEN lower(n.type) IN ('delivery_fixed', 'fixed_delivery') THEN 'fixed'
    WHEN lower(n.type) IN ('delivery_flexible', 'flexible_delivery') THEN 'flexible'
    WHEN lower(n.type) IN ('delivery_one_time', 'delivery_on_spot', 'on_spot_delivery') THEN 'on_spot'
    WHEN lower(n.type) IN ('delivery_backlog', 'backlog_delivery') THEN 'backlog'
    WHEN (contains(lower(n.type), 'delivery') OR lower(n.type) = 'deliveries') AND n.hint IS NOT NULL THEN n.hint
    WHEN (contains(lower(n.type), 'delivery') OR lower(n.type) = 'deliveries') AND lower(n.isb) IN ('true', '1', 'yes') THEN 'backlog'
    ELSE lower(n.type)
  END AS type_norm
FROM n JOIN f USING (run_id)

),
ship AS (
  SELECT * FROM tx WHERE "round" IS NOT NULL AND qty IS NOT NULL AND type_norm IN ('flexible', 'fixed', 'on_spot', 'backlog')
    AND coalesce(from_party <> 'Market', true) AND coalesce(to_party <> 'Market', true)
), arr AS (
  SELECT run_id, to_party AS company, "round" + 1 AS "round", "round" AS shipped_round, sum(qty) AS units
  FROM ship GROUP BY run_id, to_party, "round"
)
SELECT * FROM arr
