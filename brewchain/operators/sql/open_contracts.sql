-- Contracts created and never cancelled or broken (DuckDB).
SELECT DISTINCT c.run_id, c.contract_id FROM contract_log c
WHERE c.action = 'CREATED'
  AND NOT EXISTS (SELECT 1 FROM contract_log e WHERE e.run_id = c.run_id
                  AND e.contract_id IS NOT DISTINCT FROM c.contract_id AND e.action IN ('MUTUALLY_CANCELLED', 'BROKEN'))
