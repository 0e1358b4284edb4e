-- Reported against derived active contracts (DuckDB).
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
starts AS (
  SELECT run_id, "round", min(try_cast(replace(ts, 'T', ' ') AS TIMESTAMP)) AS start_ts
  FROM tx WHERE "round" IS NOT NULL AND (regexp_matches(ts, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') AND try_cast(replace(ts, 'T', ' ') AS TIMESTAMP) IS NOT NULL)
  GROUP BY run_id, "round"
), inferred AS (
  SELECT e.run_id, e.seq, e.action, e.ts,
    CASE WHEN NOT coalesce((regexp_matches(e.ts, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') AND try_cast(replace(e.ts, 'T', ' ') AS TIMESTAMP) IS NOT NULL), false) THEN NULL
         ELSE coalesce(
           (SELECT max(s."round") FROM starts s WHERE s.run_id = e.run_id AND s.start_ts <= try_cast(replace(e.ts, 'T', ' ') AS TIMESTAMP)),
           (SELECT min(s."round") FROM starts s WHERE s.run_id = e.run_id)) END AS inferred_round
  FROM ev e
), term AS (
  SELECT run_id, contract_id,
    CAST(coalesce(first(event_round ORDER BY seq) FILTER (WHERE act = 'BROKEN' AND event_round IS NOT NULL),
                  first(inferred_round ORDER BY seq) FILTER (WHERE act = 'BROKEN' AND v)) AS BIGINT) AS broken_round,
    CAST(coalesce(first(event_round ORDER BY seq) FILTER (WHERE act = 'MUTUALLY_CANCELLED' AND event_round IS NOT NULL),
                  first(inferred_round ORDER BY seq) FILTER (WHERE act = 'MUTUALLY_CANCELLED' AND v)) AS BIGINT) AS cancelled_round
  FROM (
    SELECT e.run_id, e.seq, e.contract_id, upper(e.action) AS act, e.event_round, i.inferred_round,
      coalesce((regexp_matches(e.ts, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') AND try_cast(replace(e.ts, 'T', ' ') AS TIMESTAMP) IS NOT NULL), false) AS v
    FROM ev e JOIN inferred i USING (run_id, seq)
    WHERE e.contract_id IS NOT NULL AND upper(e.action) IN ('BROKEN', 'MUTUALLY_CANCELLED')
  ) GROUP BY run_id, contract_id
),
lastr AS (
  SELECT run_id, max("round") AS lr FROM demand_log WHERE "round" IS NOT NULL GROUP BY run_id
), sc AS (
  SELECT cr.*, lastr.lr, least(t.broken_round, t.cancelled_round) AS tt
  FROM created cr JOIN lastr USING (run_id) LEFT JOIN term t USING (run_id, contract_id)
  WHERE cr.seller IS NOT NULL AND cr.buyer IS NOT NULL AND cr.start_round IS NOT NULL
    AND cr.planned_end_round IS NOT NULL AND cr.type_norm IN ('fixed', 'flexible') AND cr."length" >= 1
), sched AS (
  SELECT run_id, seq, contract_id, g.r AS "round", seller, buyer, type_norm, CAST(start_round AS BIGINT) AS start_round,
    CAST(amount AS BIGINT) AS amount,
    CASE WHEN type_norm = 'flexible' THEN CAST(trunc(CAST(amount AS DOUBLE) * CAST(0.8 AS DOUBLE)) AS BIGINT) ELSE CAST(amount AS BIGINT) END AS min_qty,
    CASE WHEN type_norm = 'flexible' THEN CAST(trunc(CAST(amount AS DOUBLE) * CAST(1.2 AS DOUBLE)) AS BIGINT) ELSE CAST(amount AS BIGINT) END AS max_qty,
    price_per_unit, coalesce(g.r = tt, false) AS terminated
  FROM sc, LATERAL (SELECT unnest(generate_series(CAST(ceil(start_round) AS BIGINT),
        least(CAST(floor(planned_end_round) AS BIGINT), lr, coalesce(tt, lr)))) AS r) g
),
st AS (
  SELECT run_id, seq, "round", company, CAST(money AS DOUBLE) AS money, CAST(beer_storage AS DOUBLE) AS inventory,
    backlog,
    CASE WHEN json_valid(backlog) AND json_type(backlog) = 'OBJECT' THEN
      coalesce((SELECT sum(CASE WHEN regexp_matches(trim(json_extract_string(j.value, '$')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
                               THEN CAST(trim(json_extract_string(j.value, '$')) AS DOUBLE) END)
                FROM json_each(backlog) AS j), 0.0)
    END AS backlog_units,
    active_contracts AS active_contracts_reported, company_type AS type, coalesce(name, company) AS name, logged_at AS ts
  FROM round_snapshots
), ls AS (
  SELECT DISTINCT ON (run_id, "round", company) * FROM st WHERE "round" IS NOT NULL ORDER BY run_id, "round", company, seq DESC
)
SELECT ls.run_id, ls."round", ls.company, ls.active_contracts_reported AS reported, coalesce(l.derived, 0) AS derived,
  ls.active_contracts_reported <> coalesce(l.derived, 0) AS mismatch
FROM ls LEFT JOIN (
  SELECT run_id, "round", company, count(*) AS derived
  FROM (SELECT run_id, seq, "round", unnest(list_distinct([seller, buyer])) AS company FROM sched WHERE NOT terminated)
  GROUP BY run_id, "round", company
) l USING (run_id, "round", company)
