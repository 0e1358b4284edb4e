-- One row per utterance of every negotiation (DuckDB).
SELECT run_id, dialogue_seq, "round", initiator, responder, turn, speakers[turn] AS speaker, messages[turn] AS text
FROM (
  SELECT run_id, seq AS dialogue_seq, "round", participants[1] AS initiator, participants[2] AS responder, speakers, messages,
    unnest(CASE WHEN len(messages) = 0 THEN [NULL::BIGINT] ELSE generate_series(1, len(messages)) END) AS turn
  FROM dialogue_log
)
