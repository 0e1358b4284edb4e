"""Near-duplicate groups of documents by bottom-k sketches of their word shingles.

A document's sketch holds the ``k`` smallest hashes of its shingle set, all from one hash function.
Inverted lists of the retained values propose pairs, the sketch of a pair's union estimates its
Jaccard similarity, and the full sets confirm it. Linked documents form groups (connected components).

The lists are kept for neighbours: two values that follow each other in a sketch. Unrelated documents of a
large corpus share single shingles by chance, but hardly ever two that are neighbours in both sketches.

How it stays linear in the input:

- Documents with equal sets become one representative before anything is compared.
- Two similar documents share many neighbours (``_least_shared``). A document that has fewer in common
  with all others drops out at once. The rest get a larger sketch and are listed only under their rarest
  neighbours, so a passage that many documents share lists none of them.
- Shingles that only one document has can't be shared. Counted over the full sets, they bound what a
  pair has in common. So does the place of a list's neighbours among a document's, rarest first: a pair
  shares none before the first that it shares. This rules out copies of one text with different edits.
- A list first compares its members with one of them, the hub: the one with the fewest values of its
  own, from which the others tend to be copied. That joins a large group of copies with as many
  comparisons as it has members. Only members that are then still in different groups are compared
  with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewchain.llm.text_arrays import mix, shingle_sets, text_slices
from brewchain.sources.work import WorkTables

HUB_ROUNDS = 2
WIDE = 4  # the second sketch's size, in first sketches
NEIGHBOURS_FROM = 0.75  # threshold below which similar sets may share no neighbours, so single values are listed
SALTS = 32  # tasks that the documents of one set of copies are dealt to


def near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, sketch_size: int = 64, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when the Jaccard similarity of their sets of ``words``-word shingles is at
    least ``threshold``; ``component_id`` is the smallest id reachable over links and ``kept`` marks
    that document. Texts with fewer words count as one shingle; null, empty and blank texts have none
    and are linked with nothing. Repeated rows stay repeated. Ids must be non-null integers. Extra
    columns of ``docs`` are not read. An empty table gives an empty result.
    """
    work = WorkTables(docs.sparkSession, "near-duplicates")
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sets = work.save("sketches", source.mapInArrow(_sketcher(words, sketch_size), "doc_id long, n_shingles long, set_id string, sketch array<long>"))

    copies = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("n_copies"))
    reps = sets.join(copies, [sets.set_id == copies.set_id, sets.doc_id == copies.rep]).select("rep", "sketch").dropDuplicates(["rep"])
    similar = work.save("similar", _shared_values(reps, threshold, sketch_size).select("rep"))
    full = work.save(
        "full_sets",
        source.join(similar.withColumnRenamed("rep", "doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(_full_sets(words), "rep long, shingles array<long>"),
    )
    size = WIDE * sketch_size
    wide = full.select("rep", F.size("shingles").alias("n"), F.slice("shingles", 1, size).alias("sketch"))
    lists = work.save("lists", _inverted_lists(wide, _unique_shingles(full), threshold, size))
    listed = work.save("listed", lists.select("rep").distinct())

    confirmed = _Confirmed(work, wide, full, threshold, size)
    labels = listed.select("rep", F.col("rep").alias("component"))
    for step in range(HUB_ROUNDS + 1):
        pairs = _hub_pairs(lists, labels, threshold, size, step) if step < HUB_ROUNDS else _pairs_between_groups(lists, labels, threshold, size)
        if confirmed.add(f"links_{step}", pairs):
            labels = connected_components(work, f"groups_{step}", listed, confirmed.links)
    labels = work.save("groups", labels)
    work.drop("lists", "full_sets", "similar")

    # documents alone in their set and group need no partner here; the others' sets are repeated for each salt
    member = copies.join(labels, "rep", "left").where("n_copies > 1 or component != rep")
    member = member.select("set_id", F.coalesce("component", "rep").alias("component"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    component = F.coalesce("component", "doc_id")
    salted = sets.select("doc_id", "n_shingles", "set_id", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"))
    return salted.join(member, ["set_id", "salt"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def _signed(hashes: np.ndarray) -> np.ndarray:
    """The hashes as signed numbers in the same order, so that Spark sorts them as numpy does."""
    return (hashes ^ np.uint64(1 << 63)).view(np.int64)


def _sketcher(words: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, data, offsets in text_slices(batch.column(1)):
                counts, names, sketches = [], [], []
                for grams in shingle_sets(data, offsets, words):
                    counts.append(len(grams))
                    names.append(f"{len(grams):x}-{int(grams.sum()):x}-{int(mix(grams + np.uint64(1)).sum()):x}" if len(grams) else None)
                    sketches.append(_signed(grams[:size]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), pa.array(counts, pa.int64()), pa.array(names, pa.string()), pa.array(sketches, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_id", "sketch"],
                )

    return run


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, data, offsets in text_slices(batch.column(1)):
                sets = [_signed(grams) for grams in shingle_sets(data, offsets, words)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), pa.array(sets, pa.list_(pa.int64()))], ["rep", "shingles"])

    return run


def _least_shared(size: Column, threshold: float, k: int) -> Column:
    """Entries (``_entries``) that two similar documents share at least, given the size of one's sketch.

    Sets that are retained whole share ``threshold`` times either's size. In larger ones each value is
    shared with that probability or more: six standard deviations below the mean leave a chance under
    1e-7 of missing a pair. A value that only one of two sets has parts at most one pair of neighbours that
    the other has, so of ``c`` common values at least ``c - 1`` less the number of such values are neighbours in both.
    """
    t = threshold
    if t < NEIGHBOURS_FROM:
        whole, mean, variance = size * t, size * t, size * t * (1 - t)
    else:
        whole, mean, variance = size * (2 * t - 1) - 1, (size - 1) * t**2, size * t**2 * (1 - t) * (1 + 3 * t)
    return F.greatest(F.lit(1), F.when(size < k * t, F.ceil(whole - 1e-9)).otherwise(F.floor(mean - 6 * F.sqrt(variance)))).cast("int")


def _entries(sketches: DataFrame, threshold: float) -> DataFrame:
    """Rows (rep, size, value): what a sketch is listed under, a hash for each two neighbouring values."""
    size = F.size("sketch").alias("size")
    if threshold < NEIGHBOURS_FROM:
        return sketches.select("rep", size, F.explode("sketch").alias("value"))
    following = F.slice("sketch", F.lit(2), F.size("sketch"))
    both = sketches.select("rep", size, F.explode(F.arrays_zip(F.col("sketch").alias("a"), following.alias("b"))).alias("two"))
    return both.where("two.b is not null").select("rep", "size", F.xxhash64("two.a", "two.b").alias("value"))


def _shared_values(sketches: DataFrame, threshold: float, k: int) -> DataFrame:
    """Rows (rep, size, shared, least): the entries that other documents have too, rarest first."""
    values = _entries(sketches, threshold)
    frequent = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return (
        values.join(frequent, "value")
        .groupBy("rep", "size")
        .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("shared"))  # at most a sketch a row
        .withColumn("least", _least_shared(F.col("size"), threshold, k))
        .where(F.size("shared") >= F.col("least"))
    )


def _unique_shingles(full: DataFrame) -> DataFrame:
    """Rows (rep, own): how many shingles of a document no other one has; documents without any are left out."""
    values = full.select("rep", F.explode("shingles").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"), F.min("rep").alias("rep"))
    return values.where("n = 1").groupBy("rep").agg(F.count(F.lit(1)).alias("own"))


def _inverted_lists(sketches: DataFrame, unique: DataFrame, threshold: float, k: int) -> DataFrame:
    """Rows (value, rep, n, own, most, rest): each document under its rarest shared values.

    ``own`` is the share of its ``n`` shingles that no other document has, ``most`` how many it can have
    in common with another. ``rest`` is how many entries it can have in common with a document
    with which it shares none that is rarer than ``value``.

    Sketches with ``c`` entries in common also have one in common outside the ``c - 1`` most frequent
    shared entries of either.
    """
    own = F.coalesce("own", F.lit(0))
    return (
        _shared_values(sketches, threshold, k)
        .join(sketches.select("rep", "n").join(unique, "rep", "left"), "rep")
        .select(
            "rep",
            "n",
            (own / F.col("n")).alias("own"),
            (F.col("n") - own).alias("most"),
            F.size("shared").alias("size"),
            F.posexplode(F.slice("shared", F.lit(1), F.size("shared") - F.col("least") + 1)).alias("place", "s"),
        )
        .select("s.value", "rep", "n", "own", "most", (F.col("size") - F.col("place")).alias("rest"))
    )


def _may_link(threshold: float, k: int, a: str, b: str) -> Column:
    """Whether two documents of one list can be similar enough, if its value is the rarest that both have.

    Similar sets have ``common`` shingles in common. A pair that this rules out in one list can still pass in
    the list of a rarer value.
    """
    n = F.col(f"{a}.n") + F.col(f"{b}.n")
    common = threshold / (1 + threshold) * n
    whole = common if threshold < NEIGHBOURS_FROM else 3 * common - 1 - n
    entries = F.when(F.greatest(f"{a}.n", f"{b}.n") <= k, whole).otherwise(_least_shared(F.lit(k), threshold, k))
    return (F.least(f"{a}.most", f"{b}.most") >= common - 1e-6) & (F.least(f"{a}.rest", f"{b}.rest") >= entries - 1e-6)


def _hub_pairs(lists: DataFrame, labels: DataFrame, threshold: float, k: int, step: int) -> DataFrame:
    """Each list's members beside the list's hub, where both are in different groups.

    In later steps the hub is taken from outside the group with the smallest id.
    """
    rows = lists.join(labels, "rep")
    candidate = F.struct("own", "rep", "component", "n", "most", "rest")
    if step:
        rows = rows.join(rows.groupBy("value").agg(F.min("component").alias("low")), "value")
        candidate = F.when(F.col("component") != F.col("low"), candidate)
    hubs = rows.groupBy("value").agg(F.min(candidate).alias("hub")).select("value", "hub.*").alias("a")
    b = rows.alias("b")
    return _pairs(hubs.join(b, (F.col("a.value") == F.col("b.value")) & (F.col("a.component") != F.col("b.component")) & _may_link(threshold, k, "a", "b")))


def _pairs_between_groups(lists: DataFrame, labels: DataFrame, threshold: float, k: int) -> DataFrame:
    """All pairs of one list whose members are still in different groups and can be similar enough."""
    rows = lists.join(labels, "rep")
    mixed = rows.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("value")
    rows = rows.join(mixed, "value")
    a, b = rows.alias("a"), rows.alias("b")
    between = (F.col("a.rep") < F.col("b.rep")) & (F.col("a.component") != F.col("b.component"))
    return _pairs(a.join(b, (F.col("a.value") == F.col("b.value")) & between & _may_link(threshold, k, "a", "b")))


def _pairs(joined: DataFrame) -> DataFrame:
    return joined.select(F.least("a.rep", "b.rep").alias("a"), F.greatest("a.rep", "b.rep").alias("b")).distinct()


class _Confirmed:
    """Links found so far; pairs are compared once."""

    def __init__(self, work: WorkTables, sketches: DataFrame, full: DataFrame, threshold: float, size: int):
        self.work, self.threshold, self.size = work, threshold, size
        self.sketches, self.full = sketches, full
        self.links: DataFrame | None = None
        self.seen: DataFrame | None = None

    def add(self, name: str, pairs: DataFrame) -> bool:
        """Test new pairs; whether any of them is a link."""
        if self.seen is not None:
            pairs = pairs.join(self.seen, ["a", "b"], "left_anti")
        likely = self.work.save(f"{name}_likely", pairs.transform(self._likely))
        # a pair of full sets is as large as two documents, so only pairs that the estimate leaves get here
        tested = self._beside(likely, self.full, "shingles")
        both = F.size(F.array_intersect("left", "right"))
        total = F.size("left") + F.size("right") - both
        links = self.work.save(name, tested.where(both >= total * self.threshold - 1e-9).select("a", "b"))
        self.links = links if self.links is None else self.links.union(links)
        self.seen = likely if self.seen is None else self.seen.union(likely)
        return not links.isEmpty()

    def _likely(self, pairs: DataFrame) -> DataFrame:
        """Pairs whose union's sketch doesn't rule them out.

        A full sketch is a sample, so five standard deviations below the threshold pass; a smaller one holds
        the whole union and is exact.
        """
        union = F.slice(F.array_sort(F.array_union("left", "right")), 1, self.size)
        both = F.size(F.array_intersect(union, F.array_intersect("left", "right")))
        n, t = F.size(union), self.threshold
        slack = F.when(n < self.size, 1e-9).otherwise(5 * F.sqrt(n * t * (1 - t)))
        return self._beside(pairs, self.sketches, "sketch").where(both >= n * t - slack).select("a", "b")

    @staticmethod
    def _beside(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        left = table.select(F.col("rep").alias("a"), F.col(column).alias("left"))
        right = table.select(F.col("rep").alias("b"), F.col(column).alias("right"))
        return pairs.join(left, "a").join(right, "b")


def connected_components(work: WorkTables, name: str, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Rows (rep, component): the smallest ``rep`` that each node reaches over ``links`` (a, b).

    Alternates two steps on written edge tables until they change nothing: every node hands its
    neighbours above it, then those below it, to the smallest neighbour. The edges turn into stars,
    in about as many rounds as the logarithm of the longest path.
    """
    edges, before, step = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), None, 0
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        edges = work.save(f"{name}_edges_{step}", small.where("u != v").distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if step:
            work.drop(f"{name}_edges_{step - 1}")
        if state == before:
            break
        before, step = state, step + 1
    return nodes.join(edges.select(F.col("u").alias("rep"), F.col("v").alias("component")), "rep", "left").select("rep", F.coalesce("component", "rep").alias("component"))
