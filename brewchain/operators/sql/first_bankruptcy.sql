-- First round with money below zero, per run (DuckDB).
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
SELECT DISTINCT ON (run_id) run_id, "round", company, money FROM ls WHERE money < 0
ORDER BY run_id, "round", CASE company WHEN 'Factory' THEN 0 WHEN 'Wholesale' THEN 1 WHEN 'Retail' THEN 2 ELSE 3 END, company
