"""The n-grams of a chunk of text leave Python in small batches."""

import pyarrow as pa
import pyarrow.compute as pc

from brewchain.llm import text_quality


def test_grams_come_in_small_batches(monkeypatch):
    monkeypatch.setattr(text_quality, "BATCH_ROWS", 10, raising=False)
    texts, sink = pa.RecordBatch.from_pydict({"text": ["a text with more than ten n-grams", None]}), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, texts.schema) as writer:
        writer.write_batch(texts)
    found = text_quality._asked(pa.table({"chunk": pa.array([3], pa.int32()), "pack": [sink.getvalue().to_pybytes()]}))
    assert len(found) > 50 and set(found["chunk"].to_pylist()) == {3}
    assert max(map(len, found.to_batches())) == 10


def test_counts_take_little_text_at_a_time():
    # made-up text
    texts = pa.RecordBatch.from_pydict({"text": ["a few words and more " * 5_000] * 30})
    counted = list(text_quality._count(iter([texts])))
    assert len(counted) >= 3
    assert sum(pc.sum(batch["n"]).as_py() for batch in counted) == 30 * 5_000 * len("a few words and more ")
