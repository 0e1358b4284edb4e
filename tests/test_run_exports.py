"""Export documents and counter files: text ids, stores that keep up with new exports, documents of any size.

All documents are made up for the tests, cut-off ones included.
"""

import json
import random

import pytest

from brewchain.operators import tokens
from brewchain.plans import jobs
from brewchain.sources.tables import read_table

SECTIONS = ("trade_log", "round_snapshots", "contract_log", "demand_log", "dialogue_log", "run_models")


def run(name, rounds, **more):
    """A document with one transaction, snapshot, demand and dialogue for each round."""
    return {
        "run_id": name,
        "transactions": [{"round": k, "from": "Factory", "to": "Wholesale", "beer": 10 * k, "money": 1.5, "type": "delivery_fixed", "timestamp": f"2026-01-01T10:0{k % 10}:00", "unit": "[{,"} for k in range(1, rounds + 1)],
        "dialogues": [{"round": k, "participants": ["Retail", "Wholesale"], "messages": [{"from": "Retail", "message": 'Say "[1, 2}" \\ or\n: no'}]} for k in range(1, rounds + 1)],
        "round_states": [{"round": k, "states": {"Retail": {"money": 5.0 * k, "beer_storage": k, "backlog": {"Market": k}}}} for k in range(1, rounds + 1)],
        "contracts": [],
        "market_demand": [{"round": k, "demand": 300} for k in range(1, rounds + 1)],
        "models_used": {"retail": {"api_type": "x", "model": "m"}},
        **more,
    }


def write(path, *documents, cut=None):
    path.write_text("\n".join(json.dumps(d) for d in documents)[:cut])
    return [str(path)]


def stored(spark, store):
    return {(r["run_id"], r["dataset"]): r["row_count"] for r in jobs.stored_rows(spark, store).collect()}


def test_text_ids(spark, tmp_path):
    terms = {"parties": ["Factory", "Wholesale"], "start_round": 1, "length": 2, "contract_type": "fixed"}
    nested = [{"action": "CREATED", "contract": {"contract_id": i, **terms}} for i in ("C-2", "C-10", "07", 7, 12.0)]
    flat = [{"action": "CREATED", "contract_id": "C-2", **terms}, {"action": "BROKEN", "round": 2, "contract_id": "C-2"}, {"action": "CREATED", "contract_id": None, **terms}]
    lines = write(tmp_path / "ids.json", run("a", 2, contracts=nested), run("b", 2, contracts=flat), run("c", 2, contracts=flat[2:]))
    found = {(r["run_id"], r["seq"]): (r["contract_id"], r["ordinal"], r["broken_round"]) for r in jobs.timeline_from_documents(spark, lines).collect()}
    assert found == {
        ("a", 1): ("C-2", 5, None), ("a", 2): ("C-10", 4, None), ("a", 3): ("07", 1, None), ("a", 4): ("7", 2, None), ("a", 5): ("12", 3, None),
        ("b", 1): ("C-2", 1, 2), ("b", 3): (None, None, None), ("c", 1): ("1", 1, None),
    }


def test_counter_files(spark, tmp_path):
    counters = {"api:model:v2": {"prompt_tokens": 5, "completion_tokens": None}, " Odd ": {"input_tokens": 7, "output_tokens": 0}}
    (tmp_path / "a.json").write_text(json.dumps(counters, indent=4))
    (tmp_path / "cut.json").write_text(json.dumps(counters, indent=4)[:60])
    for name, text in {"empty": "", "list": "[1]", "none": "{}"}.items():
        (tmp_path / f"{name}.json").write_text(text)
    found = tokens.read_token_counter_files(spark, str(tmp_path)).collect()
    assert sorted(tuple(r)[1:] for r in found if r["file_path"].endswith("/a.json")) == [(" Odd ", None, None, 7, 0), ("api:model:v2", 5, None, None, None)]
    assert len(found) == 2


@pytest.fixture
def tiny_blocks(spark):
    """Files are read in blocks of a few lines."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def contents(tables):
    return {name: sorted(map(str, getattr(tables, name).collect())) for name in SECTIONS}


def test_cut_documents_change_nothing(spark, tmp_path, tiny_blocks):
    text, path, store = json.dumps(run("long", 2), indent=1), tmp_path / "long.json", str(tmp_path / "store")
    path.write_text(text)
    before = sorted(map(tuple, jobs.normalize_long_game(spark, store, str(path)).collect()))
    assert before[-1] == ("transactions_normalized", 2, 3.0)
    inside = text.index("[1, 2}") + 6  # in a text that closes brackets
    for cut in (inside, len(text) - 1, *random.Random(1).sample(range(1, len(text)), 3), 0):
        path.write_text(text[:cut])
        with pytest.raises(Exception):
            jobs.normalize_long_game(spark, store, str(path))
    assert stored(spark, store)["long", "transactions_normalized"] == 2
    path.write_text(text)
    assert sorted(map(tuple, jobs.normalize_long_game(spark, store, str(path)).collect())) == before
