"""Source mixing on made-up rows: target entropies, block sizes, words, and columns with clashing names."""

import math

import pytest

from brewchain.llm import source_mixing as sm

SCHEMA = "doc_id long, text string, source string, block int, row string, ranks int, _at int"


def table(spark, sources):
    rows = [(k, text, source) for source, texts in sources.items() for k, text in texts]
    return spark.createDataFrame([(*r, 1, "r", 2, 3) for r in rows], SCHEMA)


@pytest.mark.parametrize("target", [0.3, 0.9, 1.3])
def test_target_entropies_below_and_above_the_corpus(spark, target):
    shares = [0.7, 0.2, 0.1]  # an entropy of 1.16 bits
    found = sm.find_exponent(spark.createDataFrame([(s,) for s in shares], "share double"), 2.0, target)
    weights = [s**found for s in shares]
    total = sum(weights)
    assert -sum(w / total * math.log2(w / total) for w in weights) == pytest.approx(target, abs=1e-6)


def test_words_are_counted_without_outer_white_space(spark):
    docs = table(spark, {"a": [(1, "a b\n"), (2, "\tc"), (3, " \n"), (4, None)], "b": [(5, "x y z")]})
    found = sm.mix_sources(docs, max_passes=1.0).collect()
    # both sources have three words, so each document comes once
    assert sorted(r["doc_id"] for r in found) == [1, 2, 3, 4, 5]
    assert {(r["block"], r["row"], r["ranks"], r["_at"]) for r in found} == {(1, "r", 2, 3)}


def test_large_sources_have_more_blocks(spark, monkeypatch):
    monkeypatch.setattr(sm, "BLOCK_ROWS", 2)
    found = sm.mix_sources(table(spark, {"a": [(k, "w") for k in range(2000)]}), max_passes=1.0)
    assert found.count() == 2000 and found.select("mix_rank").distinct().count() > 700
