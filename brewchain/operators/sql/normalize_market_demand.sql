-- Market demand per run and row, numbered by position where no round is logged (DuckDB).
WITH dmf AS (
  SELECT run_id, bool_or("round" IS NOT NULL) AS has_round FROM demand_log GROUP BY run_id
), dm AS (
  SELECT d.run_id, d.seq,
    CASE WHEN f.has_round THEN d."round" ELSE row_number() OVER (PARTITION BY d.run_id ORDER BY d.seq) END AS "round",
    CAST(d.demand AS DOUBLE) AS demand, d.logged_at AS ts
  FROM demand_log d JOIN dmf f USING (run_id)
), dpr AS (
  SELECT DISTINCT ON (run_id, "round") run_id, "round", demand FROM dm WHERE "round" IS NOT NULL ORDER BY run_id, "round", seq DESC
)
SELECT * FROM dm
