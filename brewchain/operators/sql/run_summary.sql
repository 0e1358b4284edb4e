-- End-of-run statistics per run (DuckDB).
WITH runs AS (
  SELECT run_id FROM trade_log UNION SELECT run_id FROM dialogue_log UNION SELECT run_id FROM demand_log
  UNION SELECT run_id FROM contract_log UNION SELECT run_id FROM round_snapshots
), per AS (
  SELECT run_id, id, bool_or(action = 'CREATED') AS c, bool_or(action = 'MUTUALLY_CANCELLED') AS x, bool_or(action = 'BROKEN') AS b
  FROM (SELECT DISTINCT run_id, action, coalesce(CAST(contract_id AS VARCHAR), '<null>') AS id FROM contract_log
        WHERE action IN ('CREATED', 'MUTUALLY_CANCELLED', 'BROKEN'))
  GROUP BY run_id, id
), cl AS (
  SELECT run_id, count(*) FILTER (WHERE c) AS created, count(*) FILTER (WHERE x) AS cancelled,
    count(*) FILTER (WHERE b) AS broken, count(*) FILTER (WHERE c AND NOT x AND NOT b) AS "open"
  FROM per GROUP BY run_id
)
SELECT r.run_id, coalesce(t.n, 0) AS transactions, coalesce(d.n, 0) AS dialogues, m.r AS rounds_played,
  coalesce(cl.created, 0) AS created, coalesce(cl.cancelled, 0) AS cancelled, coalesce(cl.broken, 0) AS broken,
  coalesce(cl."open", 0) AS "open"
FROM runs r
LEFT JOIN (SELECT run_id, count(DISTINCT seq) AS n FROM trade_log GROUP BY run_id) t USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS n FROM dialogue_log GROUP BY run_id) d USING (run_id)
LEFT JOIN (SELECT run_id, max("round") AS r FROM demand_log GROUP BY run_id) m USING (run_id)
LEFT JOIN cl USING (run_id)
