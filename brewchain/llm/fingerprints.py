"""SimHash fingerprints and the search for all of them within a Hamming radius, in Spark SQL functions.

Every pair of neighbouring words votes on each bit of the fingerprint, for or against as its hash has
the bit set, with its length as weight. Texts with most of their word pairs in common agree in most bits.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 2  # 64-bit numbers in a fingerprint
BITS = 64 * PARTS
BLOCK_BITS = 16
LANE = 0x0000000100000001  # two counters of 32 bits in a sum


def simhash(docs: DataFrame, id_cols: tuple[str, ...] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """Rows (*id_cols, fingerprint), one for each id; fingerprint is an array of ``PARTS`` numbers.

    Words are what white space parts, in lower case; a text with one word votes with that. Null, empty and
    blank texts have fingerprint 0. The votes of rows with the same id are added up.
    """
    words = F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"\s+")
    pairs = docs.select(*id_cols, words.alias("_w")).select(*id_cols, F.explode(F.arrays_zip(F.col("_w").alias("a"), F.slice("_w", F.lit(2), F.size("_w")).alias("b"))).alias("_p"))
    a, b = F.col("_p.a"), F.coalesce("_p.b", F.lit(""))
    weight = F.char_length(a) + F.char_length(b)
    votes = pairs.select(*id_cols, weight.cast("long").alias("_weight"), *(F.xxhash64(a, b, F.lit(k)).alias(f"_h{k}") for k in range(PARTS)))
    sums = [F.sum(F.shiftrightunsigned(f"_h{k}", i).bitwiseAND(F.lit(LANE)) * F.col("_weight")).alias(f"_s{k}_{i}") for k in range(PARTS) for i in range(32)]
    counted = votes.groupBy(*id_cols).agg(F.sum("_weight").alias("_all"), *sums)

    def bit(count: Column, place: int) -> Column:
        return F.when(count * 2 > F.col("_all"), F.lit(1 << place if place < 63 else -(1 << 63))).otherwise(F.lit(0))

    def part(k: int) -> Column:
        bits = [bit(F.col(f"_s{k}_{i}").bitwiseAND(F.lit(0xFFFFFFFF)), i) for i in range(32)]
        bits += [bit(F.shiftrightunsigned(f"_s{k}_{i}", 32), i + 32) for i in range(32)]
        return reduce(Column.bitwiseOR, bits)

    return counted.select(*id_cols, F.array(*(part(k) for k in range(PARTS))).alias("fingerprint"))


def distance(a: Column, b: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return reduce(Column.__add__, (F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(PARTS)))


def likeness(a: Column, b: Column) -> Column:
    """1 for equal fingerprints, 0 for opposite ones; unrelated texts are near one half."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as hexadecimal digits."""
    return F.lower(F.concat(*(F.lpad(F.hex(fingerprint[k]), 16, "0") for k in range(PARTS))))


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 5) -> DataFrame:
    """Pairs (query, found) of distinct fingerprints that differ in at most ``radius`` bits, equal ones too.

    Both tables have a column ``fingerprint``. A fingerprint has ``BITS / BLOCK_BITS`` blocks. Of two within
    the radius, at least that many less ``radius`` blocks are equal, so each choice of so many blocks makes a
    table that is joined on them. A pair comes from the first table that can find it.
    """
    blocks = BITS // BLOCK_BITS
    if not 0 <= radius < blocks:
        raise ValueError(f"the radius must be below {blocks}")
    tables = list(combinations(range(blocks), blocks - radius))
    block = lambda f, i: F.shiftrightunsigned(f[i * BLOCK_BITS // 64], i * BLOCK_BITS % 64).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))

    def keyed(table: DataFrame, name: str) -> DataFrame:
        f = F.col("fingerprint")
        keys = F.array(*(F.xxhash64(F.lit(t), *(block(f, i) for i in chosen)) for t, chosen in enumerate(tables)))
        return table.select("fingerprint").distinct().select(f.alias(name), F.posexplode(keys).alias(f"{name}_table", f"{name}_key"))

    q, found = F.col("query"), F.col("found")
    # blocks - radius equal blocks, counted from the left, name the first table that holds the pair
    same = [(block(q, i) == block(found, i)).cast("int") for i in range(blocks)]
    first, before = F.lit(0), F.lit(0)
    for i in range(blocks):
        first = first + F.when((same[i] == 1) & (before < blocks - radius), 1 << i).otherwise(0)
        before = before + same[i]
    masks = F.array(*(F.lit(sum(1 << i for i in chosen)) for chosen in tables))
    near = (distance(q, found) <= radius) & (masks[F.col("query_table")] == first)
    return keyed(queries, "query").join(keyed(fingerprints, "found"), (F.col("query_key") == F.col("found_key")) & (F.col("query_table") == F.col("found_table")) & near).select("query", "found")


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", range_rows: int = 4096) -> DataFrame:
    """Rows (id, text, next_id, next_text): each document beside the one with the next smaller id.

    After the smallest id follows the largest. The documents are cut into ranges of about ``range_rows``
    ids; each range also gets the row that follows its last one, so none depends on another. Null texts
    are empty.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ranges = max(1, docs.count() // range_rows)
    cuts = docs.select(id_col).approxQuantile(id_col, [k / ranges for k in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    cuts = F.array(*(F.lit(int(c)) for c in sorted(set(cuts)))).cast("array<long>")
    rows = rows.withColumn("range", F.size(F.filter(cuts, lambda c: c < F.col("id"))))
    last = rows.groupBy("range").agg(F.max("id").alias("id"))
    # a row for each range: where its largest id follows; the window is over ranges, not documents
    guests = last.select("id", F.coalesce(F.lead("range").over(Window.orderBy("range")), F.min("range").over(Window.partitionBy())).alias("visits"))
    visiting = rows.join(F.broadcast(guests), "id").select("id", "text", F.col("visits").alias("range"), F.lit(1).alias("guest"))
    ordered = Window.partitionBy("range").orderBy("guest", F.desc("id"))
    everyone = rows.select("id", "text", "range", F.lit(0).alias("guest")).union(visiting)
    return everyone.select("id", "text", "guest", F.lead("id").over(ordered).alias("next_id"), F.lead("text").over(ordered).alias("next_text")).where("guest = 0").drop("guest")
