-- Demand aligned to snapshot rounds (DuckDB).
WITH st AS (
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
aligned AS (
  SELECT r.run_id, r."round", coalesce(d.demand, 0.0) AS demand
  FROM (SELECT DISTINCT run_id, "round" FROM st WHERE "round" IS NOT NULL) r LEFT JOIN dpr d USING (run_id, "round")
), ceiling AS (
  SELECT run_id, "round", demand * 6.0 AS market_round,
    sum(demand * 6.0) OVER (PARTITION BY run_id ORDER BY "round" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_profit_cum
  FROM aligned
), lv AS (
  SELECT *, money + coalesce(inventory, 0.0) * 6.0 AS value FROM ls
), panel AS (
  SELECT run_id, "round",
    coalesce(sum(money), 0.0) AS chain_money, coalesce(sum(value), 0.0) AS chain_value,
    max(CASE WHEN company = 'Factory' THEN money END) AS f_money,
    max(CASE WHEN company = 'Wholesale' THEN money END) AS w_money,
    max(CASE WHEN company = 'Retail' THEN money END) AS r_money,
    max(CASE WHEN company = 'Factory' THEN value END) AS f_value,
    max(CASE WHEN company = 'Wholesale' THEN value END) AS w_value,
    max(CASE WHEN company = 'Retail' THEN value END) AS r_value,
    max(CASE WHEN company = 'Factory' THEN inventory END) AS f_inv,
    max(CASE WHEN company = 'Wholesale' THEN inventory END) AS w_inv,
    max(CASE WHEN company = 'Retail' THEN inventory END) AS r_inv
  FROM lv GROUP BY run_id, "round"
)
SELECT * FROM aligned
