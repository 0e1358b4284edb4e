"""Build small log tables in a temporary folder, in the same layout as the stored tables."""

TABLE_SCHEMAS = {
    "trade_log": "run_id string, seq bigint, round bigint, from_party string, to_party string, beer bigint, "
                 "money double, type string, logged_at string, extra string",
    "round_snapshots": "run_id string, seq bigint, round bigint, company string, name string, company_type string, "
                       "money double, beer_storage bigint, backlog string, active_contracts bigint, logged_at string",
    "contract_log": "run_id string, seq bigint, action string, logged_at string, contract_id bigint, parties array<string>, "
                    "start_round bigint, length bigint, amount bigint, contract_type string, fine double, "
                    "price_per_unit double, event_round bigint",
    "demand_log": "run_id string, seq bigint, round bigint, demand bigint, logged_at string",
    "dialogue_log": "run_id string, seq bigint, round bigint, participants array<string>, speakers array<string>, "
                    "messages array<string>, logged_at string",
    "run_models": "run_id string, role string, api_type string, model string, temperature double, max_tokens bigint, "
                  "system_prompt string",
    "model_calls": "call_id bigint, run_id string, company string, api_type string, model string, prompt_tokens bigint, "
                   "completion_tokens bigint, input_tokens bigint, output_tokens bigint, called_at timestamp_ntz",
    "agent_replies": "reply_id bigint, run_id string, round bigint, company string, request_id bigint, attempt bigint, "
                     "format_type string, reply_text string, replied_at timestamp_ntz",
    "order_requests": "run_id string, round bigint, seller string, buyer string, kind string, contract_id bigint, requested string",
    "stock_levels": "run_id string, round bigint, company string, on_hand bigint",
    "token_counters": "file_path string, counter_key string, prompt_tokens bigint, completion_tokens bigint, "
                      "input_tokens bigint, output_tokens bigint",
}


def write_tables(spark, folder, **rows):
    """Write every table (empty unless rows are given) as ``{folder}/{name}.parquet``."""
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)
