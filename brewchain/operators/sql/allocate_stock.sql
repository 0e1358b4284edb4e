-- Orders filled from stock in priority order (DuckDB).
WITH RECURSIVE t AS (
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
dmf AS (
  SELECT run_id, bool_or("round" IS NOT NULL) AS has_round FROM demand_log GROUP BY run_id
), dm AS (
  SELECT d.run_id, d.seq,
    CASE WHEN f.has_round THEN d."round" ELSE row_number() OVER (PARTITION BY d.run_id ORDER BY d.seq) END AS "round",
    CAST(d.demand AS DOUBLE) AS demand, d.logged_at AS ts
  FROM demand_log d JOIN dmf f USING (run_id)
), dpr AS (
  SELECT DISTINCT ON (run_id, "round") run_id, "round", demand FROM dm WHERE "round" IS NOT NULL ORDER BY run_id, "round", seq DESC
),
stk AS (
  SELECT DISTINCT ON (run_id, company, "round") run_id, company, "round", CAST(on_hand AS DOUBLE) AS on_hand
  FROM stock_levels ORDER BY run_id, company, "round"
), ms AS (
  SELECT d.run_id, d."round", coalesce(d.demand, 0.0) AS demand, coalesce(s.on_hand, 0.0) AS on_hand
  FROM dpr d LEFT JOIN stk s ON s.run_id = d.run_id AND s."round" = d."round" AND s.company = 'Retail'
),
rq AS (
  SELECT *, regexp_replace(regexp_replace(requested, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+', ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\x{2028}\x{2029}]+$', '') AS stripped FROM (SELECT DISTINCT * FROM order_requests)
), rp AS (
  -- Integers are read with ASCII digits only here; the tables hold no other digits in requests.
  SELECT * EXCLUDE (stripped), CASE WHEN regexp_matches(stripped, '^[+-]?\p{Nd}+$') THEN try_cast(stripped AS BIGINT) END AS parsed FROM rq
), band AS (
  SELECT DISTINCT ON (run_id, "round", contract_id) run_id, "round", contract_id, min_qty, max_qty, amount
  FROM sched ORDER BY run_id, "round", contract_id, seq
), bounds AS (
  SELECT rp.*, b.min_qty AS lower_bound, b.max_qty AS upper_bound, b.amount AS dflt
  FROM rp JOIN band b ON b.run_id = rp.run_id AND b."round" = rp."round" AND b.contract_id = CAST(rp.contract_id AS VARCHAR)
  WHERE rp.kind = 'flexible'
  UNION ALL
  SELECT rp.*, 0, CAST(coalesce(least(ms.demand, ms.on_hand), least(0.0, coalesce(s.on_hand, 0.0))) AS BIGINT),
    CAST(coalesce(least(ms.demand, ms.on_hand), least(0.0, coalesce(s.on_hand, 0.0))) AS BIGINT)
  FROM rp LEFT JOIN ms ON ms.run_id = rp.run_id AND ms."round" = rp."round"
          LEFT JOIN stk s ON s.run_id = rp.run_id AND s."round" = rp."round" AND s.company = 'Retail'
  WHERE rp.kind = 'market_sale'
  UNION ALL
  SELECT rp.*, 0, 500, 250 FROM rp WHERE rp.kind = 'production'
  UNION ALL
  SELECT rp.*, 0, NULL, 0 FROM rp WHERE rp.kind = 'one_time'
), clamped AS (
  SELECT run_id, "round", seller, buyer, kind, contract_id, requested, parsed, CAST(lower_bound AS BIGINT) AS lower_bound,
    CAST(upper_bound AS BIGINT) AS upper_bound, CAST(qty AS BIGINT) AS qty,
    parsed IS NULL AS defaulted, parsed IS NOT NULL AND parsed <> qty AS clamped,
    CASE WHEN kind = 'production' THEN CAST(qty AS DOUBLE) * 0.0 END AS cost
  FROM (
    SELECT *, CASE WHEN parsed IS NULL THEN dflt
                   ELSE greatest(lower_bound, CASE WHEN upper_bound IS NULL THEN parsed ELSE least(upper_bound, parsed) END) END AS qty
    FROM bounds
  )
),
flexcalls AS (
  SELECT run_id, "round", CAST(contract_id AS VARCHAR) AS contract_id, sum(qty) AS called
  FROM clamped WHERE kind = 'flexible' GROUP BY 1, 2, 3
), corders AS (
  SELECT s.run_id, s."round", s.seller, s.buyer, s.type_norm AS order_type, s.seq, s.contract_id, s.start_round,
    CAST(CASE WHEN s.type_norm = 'flexible' THEN coalesce(f.called, s.amount) ELSE s.amount END AS DOUBLE) AS qty,
    s.terminated, s.price_per_unit
  FROM sched s LEFT JOIN flexcalls f USING (run_id, "round", contract_id)
), base AS (
  SELECT * FROM corders WHERE qty >= 0 OR qty IS NULL
  UNION ALL
  SELECT run_id, "round", seller, buyer, 'one_time', 0, NULL, NULL, CAST(sum(qty) AS DOUBLE), false, NULL
  FROM clamped WHERE kind = 'one_time' GROUP BY run_id, "round", seller, buyer HAVING sum(qty) > 0
), rr AS (
  SELECT run_id, min("round") AS fr, max("round") AS lr FROM demand_log WHERE "round" IS NOT NULL GROUP BY run_id
), egrid AS (
  SELECT rr.run_id, e.seller, e.buyer, g.r AS "round"
  FROM rr, (VALUES ('Factory', 'Wholesale'), ('Wholesale', 'Retail')) e(seller, buyer),
       LATERAL (SELECT unnest(generate_series(rr.fr, rr.lr)) AS r) g
), binputs AS (
  SELECT g.run_id, g.seller, g.buyer, g."round",
    coalesce((SELECT sum(b.qty) FROM base b WHERE b.run_id = g.run_id AND b.seller = g.seller AND b.buyer = g.buyer
              AND b."round" = g."round" AND NOT b.terminated AND b.order_type IN ('fixed', 'flexible', 'one_time')), CAST(0.0 AS DOUBLE)) AS new_orders,
    coalesce((SELECT s.on_hand FROM stk s WHERE s.run_id = g.run_id AND s.company = g.seller AND s."round" = g."round"), CAST(0.0 AS DOUBLE)) AS on_hand,
    (SELECT sum(t.money) FROM tx t WHERE t.run_id = g.run_id AND t.from_party = g.seller AND t.to_party = g.buyer
       AND t."round" = g."round" AND t.type_norm = 'backlog_fee') AS fee_money,
    (SELECT count(*) FROM tx t WHERE t.run_id = g.run_id AND t.from_party = g.seller AND t.to_party = g.buyer
       AND t."round" = g."round" AND t.type_norm = 'backlog_fee') AS n_fee
  FROM egrid g
), brec AS (
  SELECT i.run_id, i.seller, i.buyer, i."round", CAST(0.0 AS DOUBLE) AS opening, i.new_orders, i.on_hand,
    greatest(CAST(0.0 AS DOUBLE), i.new_orders - i.on_hand) AS closing, i.fee_money, i.n_fee
  FROM binputs i JOIN rr ON rr.run_id = i.run_id AND i."round" = rr.fr
  UNION ALL
  SELECT i.run_id, i.seller, i.buyer, i."round", p.closing, i.new_orders, i.on_hand,
    greatest(CAST(0.0 AS DOUBLE), p.closing + i.new_orders - i.on_hand), i.fee_money, i.n_fee
  FROM brec p JOIN binputs i ON i.run_id = p.run_id AND i.seller = p.seller AND i.buyer = p.buyer AND i."round" = p."round" + 1
), ledger AS (
  SELECT run_id, seller, buyer, "round", opening, new_orders, on_hand, closing,
    closing * CASE seller WHEN 'Factory' THEN CAST(2.0 AS DOUBLE) WHEN 'Wholesale' THEN CAST(4.0 AS DOUBLE) WHEN 'Retail' THEN CAST(0.0 AS DOUBLE) END AS fee,
    CASE WHEN n_fee > 0 THEN fee_money / CASE seller WHEN 'Factory' THEN CAST(2.0 AS DOUBLE) WHEN 'Wholesale' THEN CAST(4.0 AS DOUBLE) WHEN 'Retail' THEN CAST(0.0 AS DOUBLE) END END AS logged_closing
  FROM brec
), book AS (
  SELECT * FROM base
  UNION ALL
  SELECT run_id, "round" + 1, seller, buyer, 'backlog', 0, NULL, NULL, closing, false, NULL FROM ledger WHERE closing > 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, "round", seller, buyer
    ORDER BY CASE order_type WHEN 'flexible' THEN 1 WHEN 'fixed' THEN 2 WHEN 'backlog' THEN 3 WHEN 'one_time' THEN 4 END NULLS LAST,
             start_round NULLS LAST, seq, contract_id) AS priority,
    CASE seller WHEN 'Factory' THEN CAST(2.0 AS DOUBLE) WHEN 'Wholesale' THEN CAST(4.0 AS DOUBLE) WHEN 'Retail' THEN CAST(6.0 AS DOUBLE) END
      * CASE order_type WHEN 'fixed' THEN CAST(1.1 AS DOUBLE) WHEN 'flexible' THEN CAST(1.2 AS DOUBLE) WHEN 'one_time' THEN CAST(1.0 AS DOUBLE) WHEN 'backlog' THEN CAST(0.0 AS DOUBLE) END AS unit_price
  FROM book
), allocated AS (
  SELECT r.run_id, r."round", r.seller, r.buyer, r.order_type, r.seq, r.priority, r.qty, coalesce(s.on_hand, CAST(0.0 AS DOUBLE)) AS on_hand,
    CASE WHEN r.terminated THEN CAST(0.0 AS DOUBLE) WHEN r.qty IS NOT NULL THEN least(r.qty, greatest(CAST(0.0 AS DOUBLE), coalesce(s.on_hand, CAST(0.0 AS DOUBLE)) - coalesce(sum(CASE WHEN NOT r.terminated THEN r.qty END)
      OVER (PARTITION BY r.run_id, r."round", r.seller, r.buyer ORDER BY r.priority ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), CAST(0.0 AS DOUBLE)))) END AS delivered,
    r.terminated, r.unit_price
  FROM ranked r LEFT JOIN stk s ON s.run_id = r.run_id AND s.company = r.seller AND s."round" = r."round"
)
SELECT run_id, "round", seller, buyer, order_type, seq, priority, qty, on_hand, delivered,
  CASE WHEN terminated THEN 0.0 ELSE qty - delivered END AS shortfall, delivered * unit_price AS payment FROM allocated
