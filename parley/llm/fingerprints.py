"""Document fingerprints by one-permutation MinHash, with DataFrame functions only.

Each five-word shingle is hashed once; the top bits of the hash name a bin and the
smallest hash of each bin is kept. An empty bin borrows the value of another: it tries
bins in an order of its own, the same in every document, until one is filled (optimal
densification). Only the low bits of each value are stored, packed into 64-bit words.
Two fingerprints agree by chance in one bin of ``2**BITS``, which the likeness corrects.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.session import table_path

SHINGLE_WORDS = 5
BINS = 256
BITS = 4
_PER_WORD = 64 // BITS
_BIN_SHIFT = 64 - BINS.bit_length() + 1
_PROBES = 8
_END = (1 << 63) - 1
#: Neighbouring documents are found in slices of about so many rows, and in at most so many slices.
SLICE_ROWS = 2_000
MOST_SLICES = 10_000


def _paired(first: str, second: str, apart: int) -> Column:
    """Hash of each element of one array with the element ``apart`` places on in another."""
    size = F.greatest(F.lit(0), F.size(second) - apart)
    return F.zip_with(F.slice(first, F.lit(1), size), F.slice(second, F.lit(apart + 1), size), lambda a, b: F.xxhash64(a, b))


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the packed fingerprint of a text column: an array of longs, equal for equal texts.

    Case and white space do not count. A text of fewer than five words, and one without
    words, has a single shingle; a null text has the fingerprint of an empty one. Each
    step is a column of its own, so that it is computed once however often it is used.
    """
    clean = F.btrim(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(" \t\n\x0b\f\r"))
    rows = rows.withColumn("_words", F.split(clean, r"[\x20\x09-\x0D]+"))
    rows = rows.withColumn("_two", _paired("_words", "_words", 1))
    rows = rows.withColumn("_four", _paired("_two", "_two", 2))
    whole = F.array(F.xxhash64(F.array_join("_words", " ")))
    hashes = F.when(F.size("_words") < SHINGLE_WORDS, whole).otherwise(_paired("_four", "_words", SHINGLE_WORDS - 1))
    # Sort the lower bound of every bin in with the hashes: behind each bound stands the
    # bin's smallest hash or, if the bin is empty, the next bound or the end.
    bounds = F.array(*(F.lit((b - BINS // 2) << _BIN_SHIFT) for b in range(BINS)), F.lit(_END))
    is_bound = lambda x: x.bitwiseAND(F.lit((1 << _BIN_SHIFT) - 1)) == 0
    rows = rows.withColumn("_sorted", F.sort_array(F.concat(hashes, bounds)))
    behind = F.filter(F.slice("_sorted", F.lit(2), F.size("_sorted")), lambda x, i: is_bound(F.get("_sorted", i)))
    rows = rows.withColumn("_bins", F.transform(F.slice(behind, 1, BINS), lambda x: F.when(~is_bound(x) & (x != _END), x)))
    rows = rows.withColumn("_filled", F.array_compact("_bins"))
    probe = lambda j, k: F.get("_bins", F.pmod(F.xxhash64(j, F.lit(k)), F.lit(BINS)).cast("int"))
    # after some probes, find the filled bin that comes first in this bin's order at once
    turn = lambda x, j: F.struct(F.xxhash64(j, F.shiftrightunsigned(x, _BIN_SHIFT)).alias("turn"), x.alias("value"))
    first = lambda j, filled: F.array_min(F.transform(filled, lambda x: turn(x, j)))["value"]
    value = lambda x, j, filled: F.coalesce(x, *(probe(j, k) for k in range(_PROBES)), first(j, filled))
    # hashed with the bin's number, a value that many bins borrow gives each of them its own bits
    low = lambda x, j, filled: F.xxhash64(value(x, j, filled), j).bitwiseAND(F.lit((1 << BITS) - 1))
    # a one-element array around a value keeps it from being computed anew for each element
    rows = rows.withColumn("_low", F.transform(F.array("_filled"), lambda filled: F.transform("_bins", lambda x, j: low(x, j, filled)))[0])
    word = lambda v, g: F.aggregate(F.slice(v, g * _PER_WORD + 1, _PER_WORD), F.lit(0).cast("long"), lambda done, x: F.shiftleft(done, BITS).bitwiseOR(x))
    packed = F.transform(F.array("_low"), lambda v: F.transform(F.sequence(F.lit(0), F.lit(BINS // _PER_WORD - 1)), lambda g: word(v, g)))
    return rows.withColumn(name, packed[0]).drop("_words", "_two", "_four", "_sorted", "_bins", "_filled", "_low")


def as_text(packed: Column) -> Column:
    """Hexadecimal form of a packed fingerprint."""
    return F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the shingles of two packed fingerprints."""
    lowest = sum(1 << (BITS * k) for k in range(_PER_WORD))
    def unequal(x: Column) -> Column:
        spread = x
        for k in range(1, BITS):
            spread = spread.bitwiseOR(F.shiftrightunsigned(x, k))
        return F.bit_count(spread.bitwiseAND(F.lit(lowest)))

    apart = F.aggregate(F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)), F.lit(0), lambda done, x: done + unequal(x))
    chance = 1 / (1 << BITS)
    return F.greatest(F.lit(0.0), (1 - apart / BINS - chance) / (1 - chance))


def with_next(rows: DataFrame, key: str, columns: list[str], slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Each row with ``next``: the given columns of the row with the next smaller key.

    After the smallest key comes the largest. Rows are dealt to slices of the key's
    range; the largest row of each slice is also sent to the slice above it, whose last
    row needs it, so no task sees more than its slice.
    """
    keys = rows.select(key)
    count = keys.count()
    slices = min(MOST_SLICES, -(-count // slice_rows)) or 1
    cuts = keys.select(F.percentile_approx(key, [k / slices for k in range(1, slices)] or [0.5], 20_000)).first()[0] or []
    splits = [float("-inf"), *sorted(set(map(float, cuts))), float("inf")]
    slicer = Bucketizer(splits=splits, inputCol="_key", outputCol="_slice")
    dealt = lambda df: slicer.transform(df.withColumn("_key", F.col(key).cast("double"))).drop("_key")
    tops = sorted(dealt(keys).groupBy("_slice").agg(F.max(key).alias("top")).collect())
    above = [(top.top, tops[(k + 1) % len(tops)]._slice) for k, top in enumerate(tops)]
    extra = rows.sparkSession.createDataFrame(above, f"_top {rows.schema[key].dataType.simpleString()}, _also double")
    both = dealt(rows).join(F.broadcast(extra), F.col(key) == F.col("_top"), "left")
    both = both.withColumn("_to", F.explode(F.array_compact(F.array(
        F.struct(F.col("_slice").alias("slice"), F.lit(False).alias("guest")),
        F.when(F.col("_also").isNotNull(), F.struct(F.col("_also").alias("slice"), F.lit(True).alias("guest")))))))
    order = Window.partitionBy("_to.slice").orderBy("_to.guest", F.col(key).desc())
    return both.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("not _to.guest").drop("_slice", "_top", "_also", "_to")


def fingerprint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and how near it is to an edited copy and to its neighbour.

    The edited copy ends in text of the next document instead of its own last third, so
    the report shows how well likeness follows a known change.
    """
    documents = spark.read.parquet(table_path(tables_dir, "documents")).where("doc_id is not null")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = with_fingerprint(texts, "text", "packed")
    pairs = with_next(texts, "doc_id", ["text", "packed"]).withColumn("n_chars", F.char_length("text").cast("long"))
    changed = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - changed), F.substring(F.col("next.text"), F.lit(1), changed))
    pairs = pairs.select("doc_id", "n_chars", "packed", F.col("next.packed").alias("next"), edited.alias("edited"))
    pairs = with_fingerprint(pairs.withColumn("edited_sha256", F.sha2("edited", 256)), "edited", "edited_packed")
    return pairs.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("packed")).alias("fingerprint"), as_text(F.col("edited_packed")).alias("edited_fingerprint"),
        likeness(F.col("packed"), F.col("edited_packed")).alias("near_edited"), likeness(F.col("packed"), F.col("next")).alias("near_next"),
    )
