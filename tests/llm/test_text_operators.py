"""Operators on small made-up rows against brute force, exact round trips and held-out accuracy."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from brewchain.llm import fingerprints, text_quality, warc
from brewchain.llm.language_id import fit_languages, identify_languages
from brewchain.llm.main_text import extract_main_text
from brewchain.llm.near_duplicates import near_duplicates
from brewchain.llm.packing import best_fit, pack_documents
from brewchain.llm.source_mixing import mix_sources
from brewchain.llm.text_quality import score_quality
from brewchain.llm.token_counts import token_counts
from brewchain.llm.vector_search import top_inner_products
from brewchain.session import new_work_dir
from brewchain.sources.work import WorkTables

SCHEMA = "doc_id long, text string, lang string, source string, count long, value string, id string"
ODD = [None, "", " \t\n", "a", "A", "one two", "one  two ", " x", "ﬁ é　ü", "<|endoftext|> x <s>", "!!! 123"]


def words(draw, n, letters="abcdefgh"):
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: odd ones, unrelated ones, exact copies, and copies with more and more words changed."""
    draw = random.Random(5)
    texts = ODD + [words(draw, draw.randint(3, 80)) for _ in range(40)] + ["one two"]
    base = words(draw, 90).split()
    for changed in list(range(8)) * 3:
        copy = list(base)
        for _ in range(changed):
            copy[draw.randrange(len(copy))] = words(draw, 1)
        texts.append(" ".join(copy))
    texts.append(words(draw, 3000))
    return [(k, t, "x", f"s{k % 3}", 1, "v", "i") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_brute_force(docs, rows, nothing):
    sets = {}
    for doc_id, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    group = {k: k for k in sets}
    for _ in sets:  # smallest id reachable over links
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates(docs, words=3, threshold=0.85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {k: (len(s), group[k], group[k] == k) for k, s in sets.items()}
    assert len(set(group.values())) < len(group) - 5
    assert near_duplicates(nothing).count() == 0


def test_near_duplicates_link_texts_with_their_tail_cut_off(spark):
    draw = random.Random(6)
    made = []
    for n in range(300, 501, 5):  # shingles; the copy keeps just over 85% of them
        text = words(draw, n + 2, "abcdefghijklmnop").split()
        kept = next(m for m in range(n) if len({*zip(text[:m], text[1:m], text[2:m])}) >= 0.85 * len({*zip(text, text[1:], text[2:])}))
        made += [(2 * n, " ".join(text)), (2 * n + 1, " ".join(text[:kept]))]
    found = near_duplicates(spark.createDataFrame(made, "doc_id long, text string"), words=3, threshold=0.85).collect()
    assert {r.doc_id for r in found if r.component_id != r.doc_id // 2 * 2} == set()


@pytest.mark.parametrize("threshold", [0.5, 0.75, 0.8, 0.9])
def test_near_duplicates_of_all_sizes_are_linked(spark, threshold):
    draw, made = random.Random(7), []
    for n in range(2, 60):  # distinct words; the copy lacks or replaces as many as it may
        base = [f"w{n}x{k}" for k in range(n)]
        cut, swapped = int(n * (1 - threshold) + 1e-9), int(n * (1 - threshold) / (1 + threshold) + 1e-9)
        other = list(base)
        for k in draw.sample(range(n), swapped):
            other[k] += "y"
        made += [(10 * n, " ".join(base)), (10 * n + 1, " ".join(draw.sample(base, n - cut))), (10 * n + 2, " ".join(other))]
    found = near_duplicates(spark.createDataFrame(made, "doc_id long, text string"), words=1, threshold=threshold).collect()
    assert {r.doc_id for r in found if r.component_id != r.doc_id // 10 * 10} == set()


def test_token_counts_equal_the_library(docs, rows, nothing):
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    whole = sentencepiece.SentencePieceProcessor(model_file=file)
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(docs, file, limit=100).collect()}
    expected = {k: (len((t or "").encode()), len(whole.encode(t or "")), len(whole.encode(t or "")) > 100) for k, t, *_ in rows}
    assert found == expected
    assert token_counts(nothing, file).count() == 0


def test_packing_round_trip(docs, rows, nothing):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    pieces = pack_documents(docs.union(docs.where("doc_id = 20")), file, end_id=2, length=64).toPandas()
    assert (pieces["doc_id"] == 20).sum() == 2 * pieces.query("doc_id == 20")["piece"].nunique()
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = pieces[pieces["doc_id"] == doc_id].drop_duplicates("piece").sort_values("piece")
        assert own["length"].sum() == len(ids) and (own["length"].iloc[1:] == 64).all()
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own["start"], own["length"])] == own["ids_crc32"].tolist()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 64
    assert pack_documents(nothing, file, 2).count() == 0


def test_best_fit_takes_the_tightest_bin():
    lengths = np.array(sorted((random.Random(1).randint(1, 50) for _ in range(500)), reverse=True))
    room, expected = [], []
    for n in lengths:
        fitting = [r for r in room if r >= n]
        at = room.index(min(fitting)) if fitting else len(room)
        if not fitting:
            room.append(50)
        expected.append(room[at])
        room[at] -= n
    bins, offsets = best_fit(lengths, 50)
    assert (50 - offsets).tolist() == expected and bins.max() + 1 == len(room)


def test_vector_search_equals_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = [(k, [float(x) for x in draw.normal(size=8).round(1)]) for k in range(200)]
    vectors += [(200 + k, vectors[7][1]) for k in range(30)]  # ties
    odd = [(300, None), (301, [1.0, None]), (302, [float("nan")] * 8), (303, [float("inf")] * 8), (304, [2.0]), (305, [])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in top_inner_products(table, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {k: np.pad(np.floor(64 * np.array(v, np.float32).astype(float)), (0, 8 - len(v))).astype(int) for k, v in vectors + odd[4:]}
    for q in (k for k in whole if k % 20 == 0):
        best = sorted(((-int(v @ whole[q]), k) for k, v in whole.items() if k != q))[:5]
        assert found[q] == [(k, -s) for s, k in best]
    assert top_inner_products(table.limit(0), F.lit(True)).count() == 0


def test_vector_search_answers_each_row_of_a_repeated_query(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (0, [0.0, 1.0])] + [(k, [float(k), float(-k)]) for k in range(1, 10)]
    found = top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0, k=3).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(1, 1), (1, 9), (1, 9), (2, 2), (2, 8), (2, 8), (3, 3), (3, 7), (3, 7)]


def test_languages_of_held_out_texts(spark, docs, nothing):
    draw = random.Random(2)
    made = [(k, words(draw, 40, "abcdefg" if k % 2 else "ghijklm"), "ab" if k % 2 else "gh") for k in range(200)]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = fit_languages(table.where("doc_id >= 50"))
    found = identify_languages(table.where("doc_id < 50"), model).collect()
    assert [r.lang_pred for r in sorted(found)] == [lang for _, _, lang in made[:50]]
    odd = {r.doc_id: r.lang_pred for r in identify_languages(docs, model).collect()}
    assert [odd[k] == "und" for k in (0, 1, 2, 3, 10)] == [True, True, True, False, True]
    assert {r.lang_pred for r in identify_languages(docs, fit_languages(nothing)).collect()} == {"und"}


def test_quality_rejects_noise_and_repetition(spark, docs, nothing):
    draw = random.Random(4)
    good = [(k, words(draw, 60), "x") for k in range(300)]
    bad = [(1000 + k, words(draw, 60, "#$%&*!"), "x") for k in range(10)] + [(2000, "abc " * 80, "x"), (2001, None, None), (2002, " ", "y")]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    passed = {r.doc_id for r in score_quality(table, table.where("doc_id < 250")).where("accepted").collect()}
    assert passed <= set(range(300)) and len(passed) > 290
    assert score_quality(docs, nothing).where("accepted").count() == docs.where(r"text rlike '\\S'").count()
    assert score_quality(nothing, nothing).count() == 0


def test_text_bits_equal_a_plain_model(spark, monkeypatch):
    draw = random.Random(8)
    made = [(k, words(draw, 60, "abcdefghijklmnopqrstuvwxyz"), "x") for k in range(400)]
    counts = [{} for _ in range(6)]  # of n-grams by length; lower ones count the characters they follow
    for _, text, _ in made[:300]:
        for k in range(len(text)):
            gram = ("\0" * 4 + text)[k : k + 5]
            counts[5][gram] = counts[5].get(gram, 0) + 1
    for n in range(4, 0, -1):
        for gram in counts[n + 1]:
            counts[n][gram[1:]] = counts[n].get(gram[1:], 0) + 1
    cuts = [text_quality.discounts(*(list(c.values()).count(k) for k in (1, 2, 3, 4))) for c in counts]
    after = {}
    for n in range(1, 6):
        for gram, count in counts[n].items():
            total, cut = after.get((n, gram[:-1]), (0, 0))
            after[n, gram[:-1]] = total + count, cut + cuts[n][min(count, 3) - 1]

    def probability(gram):
        if not gram:
            return 2.0**-12
        count, (total, cut) = counts[len(gram)].get(gram, 0), after.get((len(gram), gram[:-1]), (0, 0))
        own = (count - cuts[len(gram)][min(count, 3) - 1]) / total if count else 0
        return own + (cut / total if total else 1) * probability(gram[1:])

    monkeypatch.setattr(text_quality, "CHUNK_BYTES", 30_000)
    monkeypatch.setattr(text_quality, "PACK_BYTES", 2_000)
    table = spark.createDataFrame(made, "id long, text string, lang string")
    model = text_quality.fit_kneser_ney(table.where("id < 300").select("text"), WorkTables(spark, "model-test"))
    found = {r.id: r.bits for r in text_quality.text_bits(table, model).collect()}
    expected = {k: -np.mean([np.log2(probability(("\0" * 4 + t)[i : i + 5])) for i in range(len(t))]) for k, t, _ in made}
    assert found == pytest.approx(expected, abs=1e-4)


def test_all_characters_have_symbols_of_their_own():
    texts = ["".join(map(chr, range(a, a + 1000))) for a in (1, 1000, 0x4E00, 0x20000, 0x10FC00)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.concatenate(([0], np.cumsum([len(t.encode()) for t in texts])))
    symbols, rows = text_quality._symbols(data, offsets)
    first = text_quality.SINGLE + (1 << text_quality.LOW_BITS)
    found, high = [[] for _ in texts], None
    for row, (a, b) in enumerate(zip(rows[:-1], rows[1:])):
        for symbol in symbols[a:b].tolist():
            if symbol >= first:
                high = symbol - first
            else:
                found[row].append(chr(symbol if high is None else (high << text_quality.LOW_BITS) + symbol - text_quality.SINGLE))
                high = None
    assert ["".join(t) for t in found] == texts and symbols.max() < 1 << text_quality.BITS


def test_mixing_loses_nothing_and_keeps_its_limit(spark, nothing):
    made = [(k, "w " * 10, None if k % 50 == 0 else "big" if k % 10 else "small") for k in range(4000)] + [(5000, None, "empty"), (5000, None, "empty")]
    table = spark.createDataFrame(made, "doc_id long, text string, source string")
    passes = {r.source: r["count"] for r in mix_sources(table, max_passes=2.0).groupBy("source").count().collect()}
    size = {r.source: r["count"] for r in table.groupBy("source").count().collect()}
    assert passes["big"] == size["big"] and passes["empty"] == 2
    assert passes[None] == pytest.approx(2 * size[None], rel=0.05) and size["small"] < passes["small"] < 2 * size["small"]
    assert mix_sources(nothing).count() == 0
    even = mix_sources(table.where("source in ('big', 'small')"), target_entropy=1.0, budget=8000.0).groupBy("source").count().collect()
    assert abs(even[0]["count"] - even[1]["count"]) < 60


def test_fingerprints(docs, spark):
    prints = fingerprints.simhash(docs).cache()
    same = prints.join(docs.select("doc_id", "text"), "doc_id").where("text is not null").groupBy("text").agg(F.countDistinct("fingerprint").alias("n"))
    assert same.agg(F.max("n")).first()[0] == 1
    near = {(tuple(r.query), tuple(r.found)) for r in fingerprints.within_radius(prints, prints, radius=5).collect()}
    distinct = {tuple(r.fingerprint) for r in prints.collect()}
    differ = lambda a, b: sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(a, b))
    assert near == {(a, b) for a in distinct for b in distinct if differ(a, b) <= 5}
    following = {r.id: r.next_id for r in fingerprints.with_next_text(docs, range_rows=7).collect()}
    ids = sorted(following, reverse=True)
    assert [following[k] for k in ids] == ids[1:] + ids[:1]


def test_archives_round_trip(spark):
    pages = [(1, "http://a", "<p>x</p>"), (2, "http://b", "<p>x</p>"), (3, None, None), (4, "http://é \r\n d", "é" * 100_000), (5, "u", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = new_work_dir(spark, "archives-test")
    headers = {r.page_id: r for r in warc.archive_pages(table, path).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in headers.items()} == {1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 5), 4: ("response", None), 5: ("response", None)}
    assert all(headers[k].payload_bytes == len((h or "").encode()) and headers[k].payload_digest == warc.payload_digest((h or "").encode()) for k, _, h in pages)
    stored = warc.read_warc(spark, path).where("record_type = 'response'").collect()
    assert {r.record_id: bytes(r.payload).decode() for r in stored} == {f"<urn:page:{k}>": h for k, _, h in pages if k in (2, 4, 5)}


def test_plain_archives_can_be_read(spark, tmp_path):
    row = {"record_type": "response", "record_id": "<urn:x>", "target_uri": "u", "refers_to": None, "payload": b"abc"}
    (tmp_path / "a.warc").write_bytes(warc.record(row, "2026-01-01T00:00:00Z") * 3)
    assert [bytes(r.payload) for r in warc.read_warc(spark, str(tmp_path)).collect()] == [b"abc"] * 3


def test_main_text(spark):
    page = """<body><div class="menu"><a href=/>home</a> <a href=/b>news</a></div><div class="post-body"><h1>A &amp; B</h1>
    <p>First  paragraph, which is long enough to be one.<p>Second <b>bold</b> part, and more words in it.</div>
    <div id="comments"><p>I like this text, said a reader of it.</p></div><script>var a = "<p>no</p>";</script><footer>&copy; us</footer></body>"""
    table = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<"), (5, page)], "page_id long, html string")
    found = {r.page_id: r.text for r in extract_main_text(table).collect()}
    assert found[1] == found[5] == "A & B\n\nFirst paragraph, which is long enough to be one.\n\nSecond bold part, and more words in it."
    assert found[2] == found[3] == ""
    assert extract_main_text(table.limit(0)).count() == 0
