-- How each negotiation ended (DuckDB).
SELECT run_id, seq, "round", initiator, messages, end_turn, speakers[end_turn] AS ended_by,
  end_turn IS NULL AND messages >= 20 AS hit_cap
FROM (
  SELECT run_id, seq, "round", participants[1] AS initiator, CAST(len(messages) AS BIGINT) AS messages, speakers,
    CAST(list_min(list_filter(generate_series(2, greatest(len(messages), 2)),
      lambda i: i <= len(messages) AND contains(upper(messages[i]), 'TERMINATE_CONVERSATION'))) AS BIGINT) AS end_turn
  FROM dialogue_log
)
