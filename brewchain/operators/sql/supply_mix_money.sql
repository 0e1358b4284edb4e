-- Absolute money moved per mix type, per run and round (DuckDB).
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
kept AS (
  SELECT * FROM tx
  WHERE coalesce(lower(type) <> 'market_sale', true)
    AND coalesce(from_party <> 'Market', true)
    AND coalesce(to_party <> 'Market', true)
    AND "round" IS NOT NULL
), kf AS (
  SELECT run_id, bool_or(qty IS NOT NULL) AS hq,
    bool_or(q1 IS NOT NULL) AS h1, bool_or(q2 IS NOT NULL) AS h2, bool_or(q3 IS NOT NULL) AS h3,
    bool_or(q4 IS NOT NULL) AS h4, bool_or(q5 IS NOT NULL) AS h5, bool_or(q6 IS NOT NULL) AS h6
  FROM kept GROUP BY run_id
), dq AS (
  SELECT k.run_id, k.seq, k."round", k.from_party, k.to_party,
    CASE WHEN kf.hq THEN k.qty WHEN kf.h1 THEN q1 WHEN kf.h2 THEN q2 WHEN kf.h3 THEN q3 WHEN kf.h4 THEN q4
         WHEN kf.h5 THEN q5 WHEN kf.h6 THEN q6 END AS qty,
    k.money, k.type_norm
  FROM kept k JOIN kf USING (run_id)
), deliveries AS (
  SELECT *, coalesce(qty > 0, false) AS in_volume, coalesce(abs(money) > 0, false) AS in_money FROM dq
),
ev0 AS (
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
matches AS (
  SELECT d.run_id, d.seq,
    max(CASE WHEN e.type_norm = 'fixed' THEN 2 WHEN e.type_norm = 'flexible' THEN 1 END) AS pr
  FROM deliveries d JOIN eligible e
    ON d.run_id = e.run_id AND e.seller = d.from_party AND e.buyer = d.to_party
   AND e.start_round <= d."round" AND d."round" <= e.planned_end_round
  GROUP BY d.run_id, d.seq
), attributed AS (
  SELECT d.*, CASE m.pr WHEN 2 THEN 'fixed' WHEN 1 THEN 'flexible' END AS matched_type
  FROM deliveries d LEFT JOIN matches m USING (run_id, seq)
), labelled AS (
  SELECT *,
    CASE WHEN type_norm IN ('flexible', 'fixed', 'on_spot', 'backlog') THEN type_norm
         WHEN coalesce(matched_type, type_norm) IN ('flexible', 'fixed', 'on_spot', 'backlog') THEN coalesce(matched_type, type_norm)
         ELSE 'on_spot' END AS mix_type
  FROM attributed
),
mixrounds AS (
  SELECT DISTINCT run_id, "round" FROM tx WHERE "round" IS NOT NULL
    AND run_id IN (SELECT run_id FROM labelled WHERE in_money)
), sums AS (
  SELECT run_id, "round",
    coalesce(sum(CASE WHEN mix_type = 'flexible' THEN abs(money) END), 0.0) AS flexible,
    coalesce(sum(CASE WHEN mix_type = 'fixed' THEN abs(money) END), 0.0) AS fixed,
    coalesce(sum(CASE WHEN mix_type = 'on_spot' THEN abs(money) END), 0.0) AS on_spot,
    coalesce(sum(CASE WHEN mix_type = 'backlog' THEN abs(money) END), 0.0) AS backlog
  FROM labelled WHERE in_money GROUP BY run_id, "round"
), amounts AS (
  SELECT r.run_id, r."round", coalesce(s.flexible, 0.0) AS flexible, coalesce(s.fixed, 0.0) AS fixed,
    coalesce(s.on_spot, 0.0) AS on_spot, coalesce(s.backlog, 0.0) AS backlog
  FROM mixrounds r LEFT JOIN sums s USING (run_id, "round")
)
SELECT * FROM amounts
