-- Per-round feedback metrics of each company (DuckDB).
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
)
SELECT run_id, company, "round",
  money - CASE WHEN pr IS NULL THEN 10000.0 ELSE pm END AS money_change,
  inventory - CASE WHEN pr IS NULL THEN 300.0 ELSE pi END AS inventory_change,
  b - CASE WHEN pr IS NULL THEN 0.0 ELSE pb END AS backlog_change,
  inventory * 0.5 AS storage_cost,
  CASE WHEN pr IS NULL THEN 0.0 ELSE pb END * CASE company WHEN 'Factory' THEN 2.0 WHEN 'Wholesale' THEN 4.0 ELSE 0.0 END AS backlog_fees_paid,
  money AS ending_money, inventory AS ending_inventory, b AS ending_backlog
FROM (
  SELECT *, coalesce(backlog_units, 0.0) AS b,
    lag("round") OVER w AS pr, lag(money) OVER w AS pm, lag(inventory) OVER w AS pi, lag(coalesce(backlog_units, 0.0)) OVER w AS pb
  FROM ls WINDOW w AS (PARTITION BY run_id, company ORDER BY "round")
)
