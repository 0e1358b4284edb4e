-- Retail's sale to the market each round (DuckDB).
WITH dmf AS (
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
)
SELECT run_id, "round", demand, on_hand, greatest(0.0, least(demand, on_hand)) AS sold,
  greatest(0.0, least(demand, on_hand)) * 6.0 AS revenue, demand - greatest(0.0, least(demand, on_hand)) AS unmet FROM ms
