"""Groups of documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

Two sets that similar share some of their rarest shingles: in any fixed order of all
shingles, the first quarter (and three) of each set has three in common. Documents that
share such a shingle form a tile. Pairs meet in too few tiles by chance, sizes outside the band that the
threshold allows are left out, a bitmap of hashed shingles, as wide as its size band
needs, bounds the overlap of two sets from above, and only then are their sorted
shingles compared exactly.

All pairs of a tile are not compared, since thousands of copies may share one. First
each set meets a few pivots of its tiles, in several rounds, which joins nearly all
copies into components. Pivots are sets of mostly frequent shingles: copies with few
changes, which more of the others resemble. Then components that still share tiles are
cut into blocks of bounded size, and a task compares the bitmaps of two blocks at once;
only pairs that may be similar leave it.
A pair inside one component can add nothing, so no link between components is lost.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.llm import words as W
from parley.session import cut_lineage, table_path

SHINGLE_WORDS = 5
#: Counters of the sketch that orders shingles by frequency. Any order is right; a good one keeps tiles small.
COUNTERS = 1 << 16
PIVOTS = 3
#: Times that sets meet new pivots before those of different components meet one another. More rounds leave fewer pairs; the result is the same.
ROUNDS = 2
#: Share by which chance may change the order in which the sets of a tile become pivots.
CHANCE = 0.1
#: Bits of a bitmap for each shingle, at least. More bits tell more unlike sets apart.
BITS_A_SHINGLE = 4
#: Bytes of the bitmaps in one block of a component, about.
BLOCK_BYTES = 1 << 15
#: Tiles that two similar sets share at least, if they overlap in so many shingles at all.
COMMON_TILES = 3
#: Sets whose ids are sent to all tasks to pick their texts; beyond that the texts are shuffled instead.
BROADCAST_SETS = 1_000_000
#: Links that one task follows, about, while components are found.
EDGES_A_TASK = 20_000


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64) % COUNTERS


def shingle_frequencies(documents: DataFrame) -> np.ndarray:
    """Documents per counter of shingles, over all documents."""
    def count(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, data, offsets in W.text_slices(batch["text"]):
                total += np.bincount(_counter(W.shingles(W.hash_words(data, offsets, W.SPACED), SHINGLE_WORDS)[1]), minlength=COUNTERS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"at": pa.array(at, pa.int32()), "n": total[at]})

    counts = np.zeros(COUNTERS, np.int64)
    rows = documents.select("text").mapInArrow(count, "at int, n long").groupBy("at").agg(F.sum("n").alias("n"))
    for row in rows.collect():
        counts[row["at"]] = row.n
    return counts


def _set_ids(rows: np.ndarray, hashes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(size, id) of each row's set of shingles; equal sets have equal ids."""
    sizes = np.bincount(rows, minlength=count)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(W.mix(hashes), out=total[1:])
    ends = np.cumsum(sizes)
    return sizes, W.mix(total[ends] - total[ends - sizes]).view(np.int64)


def _bitmaps(rows: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """For each row a bitmap of at least 64 bits and ``BITS_A_SHINGLE`` a shingle, its width a power of two.

    A bit is set if an odd number of shingles fall on it, so two bitmaps differ in no
    more bits than their sets do in shingles.
    """
    width = 1 << np.maximum(6, np.ceil(np.log2(BITS_A_SHINGLE * np.maximum(sizes, 1))).astype(np.int64))
    start = np.cumsum(width) - width
    bit = start[rows] + (hashes & (width[rows] - 1).astype(np.uint64)).astype(np.int64)
    odd = (np.bincount(bit, minlength=int(width.sum())) & 1).astype(np.uint8)
    words = np.packbits(odd, bitorder="little").view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.append(start, width.sum()) // 64, pa.int32()), pa.array(words))


def shingle_sets(documents: DataFrame) -> DataFrame:
    """(doc_id, size, set_id, bitmap) of every document; set_id is null for one without words."""
    def describe(batches):
        for batch in batches:
            for first, data, offsets in W.text_slices(batch["text"]):
                rows, hashes = W.shingles(W.hash_words(data, offsets, W.SPACED), SHINGLE_WORDS)
                sizes, ids = _set_ids(rows, hashes, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(sizes)), pa.array(sizes), pa.array(ids, mask=sizes == 0), _bitmaps(rows, hashes, sizes)],
                    ["doc_id", "size", "set_id", "bitmap"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, size long, set_id long, bitmap array<long>")


def _tiles(documents: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """(tile, set_id, size, most, usual): the rarest quarter of each set's shingles, where sets share one that may be similar.

    ``most`` is the greatest size of a similar set for which the tile is among the first
    ``COMMON_TILES`` that both share: the later a shingle stands in the order of a set, the
    fewer can follow that are shared too. ``usual`` is the mean frequency of all shingles
    of the set, to about one in a hundred.
    """
    shared = documents.sparkSession.sparkContext.broadcast(frequencies)

    def rarest(batches):
        for batch in batches:
            for _, data, offsets in W.text_slices(batch["text"]):
                rows, hashes = W.shingles(W.hash_words(data, offsets, W.SPACED), SHINGLE_WORDS)
                sizes, ids = _set_ids(rows, hashes, len(offsets) - 1)
                frequency = shared.value[_counter(hashes)]
                usual = (np.bincount(rows, frequency, len(sizes)) / np.maximum(sizes, 1)).astype(np.float32)
                usual = (usual.view(np.uint32) & np.uint32(0xFFFF0000)).view(np.float32)  # shorter once compressed
                order = np.lexsort((hashes, frequency, rows))
                place = np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[rows]
                first = place < sizes[rows] // 4 + COMMON_TILES
                at = rows[first]
                size = sizes[at]
                # an overlap of 3/7 of both sizes must fit into the shingles from here on and the shared ones before
                most = np.minimum(4 * size, 4 * size + 7 * (COMMON_TILES - 1 - place[first])) // 3
                # what differs between the rows of one set stands first, so that the rest compresses to almost nothing
                yield pa.RecordBatch.from_pydict({
                    "tile": hashes[order][first].view(np.int64), "most": most.astype(np.int32), "set_id": ids[at], "size": size.astype(np.int32), "usual": usual[at]})

    rows = documents.select("text").mapInArrow(rarest, "tile long, most int, set_id long, size int, usual float")
    return _differing(_with_partners(_differing(rows, "set_id").distinct()), "set_id")


def _differing(tiles: DataFrame, column: str) -> DataFrame:
    """The rows of tiles in which the column has more than one value."""
    tile = Window.partitionBy("tile")
    rows = tiles.withColumn("least", F.min(column).over(tile)).withColumn("greatest", F.max(column).over(tile))
    return rows.where("least < greatest").drop("least", "greatest")


def _with_partners(tiles: DataFrame) -> DataFrame:
    """The rows without those of sets that are similar to no other set of the tile, by size and ``most``.

    Two sets count in a tile only if neither is larger than the other's ``most``. A larger
    partner is at least as large as the next set in order of size; a smaller one is among
    the sets before.
    """
    by_size = Window.partitionBy("tile").orderBy("size", "set_id")
    before = by_size.rowsBetween(Window.unboundedPreceding, -1)
    rows = tiles.withColumns({"next": F.lead("size").over(by_size), "least": F.min("size").over(before), "reach": F.max("most").over(before)})
    return rows.where("most >= next or (most >= least and reach >= size)").drop("next", "least", "reach")


def _with_pivots(tiles: DataFrame, number: int) -> DataFrame:
    """The rows with (pivot, pivot_size), the set that each meets in this round; null where that is in its own component."""
    band = F.floor(F.log("size") / math.log(4 / 3))
    chance = F.pmod(F.xxhash64("set_id", F.pmod("tile", F.lit(PIVOTS)), F.lit(number)), F.lit(1000)) / 1000
    turn = -F.col("usual") * (1 - CHANCE * chance)
    first = F.min(F.struct(turn.alias("turn"), "set_id", "size", "component")).over(Window.partitionBy("tile", band))
    other = F.col("component") != F.col("first.component")
    rows = tiles.withColumn("first", first)
    return rows.withColumns({"pivot": F.when(other, F.col("first.set_id")), "pivot_size": F.when(other, F.col("first.size"))}).drop("first")


def _shingles_of(documents: DataFrame, sets: DataFrame) -> DataFrame:
    """(set_id, shingles) of the given (set_id, doc_id), the sorted hashes as bytes."""
    def describe(batches):
        for batch in batches:
            for first, data, offsets in W.text_slices(batch["text"]):
                rows, hashes = W.shingles(W.hash_words(data, offsets, W.SPACED), SHINGLE_WORDS)
                bounds = np.searchsorted(rows, np.arange(len(offsets)))
                shingles = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch["set_id"].slice(first, len(shingles)), pa.array(shingles, pa.binary())], ["set_id", "shingles"])

    wanted = F.broadcast(sets) if sets.count() <= BROADCAST_SETS else sets
    return documents.select("doc_id", "text").join(wanted, "doc_id").select("set_id", "text").mapInArrow(describe, "set_id long, shingles binary")


def _links(pairs: DataFrame, sets: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are similar enough; ``sets`` has one document of each set."""
    for n in "ab":
        pairs = pairs.join(sets.withColumnsRenamed({"set_id": n} | {c: f"{c}_{n}" for c in ("doc_id", "size", "bitmap")}), n)
    pairs = pairs.where("4 * least(size_a, size_b) >= 3 * greatest(size_a, size_b)")
    # sizes this near differ by one width at most; the wider bitmap folds in two
    half = lambda x: F.floor(F.size(x) / 2).cast("int")
    folded = lambda x: F.zip_with(F.slice(x, F.lit(1), half(x)), F.slice(x, half(x) + 1, half(x)), lambda p, q: p.bitwiseXOR(q))
    same = lambda x, y: F.when(F.size(x) > F.size(y), folded(x)).otherwise(F.col(x))
    unequal = F.zip_with(same("bitmap_a", "bitmap_b"), same("bitmap_b", "bitmap_a"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(unequal, F.lit(0), lambda done, x: done + x)
    pairs = cut_lineage(pairs.where(7 * apart <= F.col("size_a") + F.col("size_b")).select("a", "b", "doc_id_a", "doc_id_b"))

    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch["shingles_a"], batch["shingles_b"], strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                common = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * common >= 75 * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    wanted = pairs.select(F.col("a").alias("set_id"), F.col("doc_id_a").alias("doc_id")).union(pairs.select("b", "doc_id_b")).distinct()
    shingles = cut_lineage(_shingles_of(documents, wanted))
    for n in "ab":
        pairs = pairs.join(shingles.withColumnsRenamed({"set_id": n, "shingles": f"shingles_{n}"}), n)
    return cut_lineage(pairs.select("a", "b", "shingles_a", "shingles_b").mapInArrow(compare, "a long, b long"))


def _meeting(pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of rows (x, y, size_x, size_y), one for each shared tile, that may be similar."""
    pairs = pairs.where("4 * least(size_x, size_y) >= 3 * greatest(size_x, size_y)")
    pairs = pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), (F.col("size_x") + F.col("size_y")).alias("both"))
    return pairs.groupBy("a", "b", "both").count().where(F.col("count") >= F.least(F.lit(COMMON_TILES), F.ceil(3 * F.col("both") / 7))).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """(node, component) of all nodes of the links (a, b): the least node that each can reach.

    Labels spread over links and along labels until none changes.
    """
    edges = cut_lineage(links.select("a", "b").union(links.select("b", "a")).distinct())
    count = edges.count()
    tasks = 8 + count // EDGES_A_TASK
    edges = edges.coalesce(tasks)
    labels = cut_lineage(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("component")).coalesce(tasks))
    while True:
        near = edges.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        spread = near.join(labels, "node").select("node", F.col("component").alias("before"), F.least("component", "near").alias("to"))
        ahead = labels.select(F.col("node").alias("to"), F.col("component").alias("ahead"))
        spread = spread.join(ahead, "to", "left").select("node", "before", F.least("to", F.coalesce("ahead", "to")).alias("component"))
        spread = cut_lineage(spread.coalesce(tasks))
        changed = spread.where("component < before").limit(1).count()
        labels = spread.select("node", "component")
        if not changed:
            return labels


def _open_tiles(tiles: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows (tile, set_id, size, most, usual, component) of tiles in which sets of different components meet."""
    rows = tiles.select("tile", "most", "set_id", "size", "usual").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
    rows = rows.select("tile", "most", "set_id", "size", "usual", F.coalesce("component", "set_id").alias("component"))
    return _differing(rows, "component")


def _meeting_components(tiles: DataFrame) -> DataFrame:
    """(component_x, component_y) of components that share enough tiles, at sizes near enough, to hold similar sets."""
    groups = tiles.groupBy("tile", "component").agg(F.min("size").alias("small"), F.max("most").alias("most"))
    x, y = (groups.withColumnsRenamed({c: f"{c}_{n}" for c in ("component", "small", "most")}) for n in "xy")
    meet = x.join(y, "tile").where("component_x < component_y and most_x >= small_y and most_y >= small_x")
    meet = meet.groupBy("component_x", "component_y").agg(F.count("*").alias("tiles"), F.min(F.col("small_x") + F.col("small_y")).alias("both"))
    return meet.where(F.col("tiles") >= F.least(F.lit(COMMON_TILES), F.ceil(3 * F.col("both") / 7))).select("component_x", "component_y")


def _blocks(tiles: DataFrame, sets: DataFrame) -> DataFrame:
    """(component, width, small, large, members): each component's sets in order of size, cut into blocks of bitmaps of one width."""
    rows = tiles.select("component", "set_id").distinct().join(sets.select("set_id", "size", "bitmap"), "set_id").withColumn("width", F.size("bitmap"))
    place = F.row_number().over(Window.partitionBy("component", "width").orderBy("size", "set_id"))
    rows = rows.withColumn("block", F.floor(place * F.col("width") * 8 / BLOCK_BYTES))
    found = rows.groupBy("component", "width", "block").agg(
        F.min("size").alias("small"), F.max("size").alias("large"), F.collect_list(F.struct("set_id", "size", "bitmap")).alias("members"))
    return found.drop("block")


def _members(block: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, sizes, matrix of bitmaps) of a block."""
    ids, sizes, bitmaps = (block.values.field(n) for n in ("set_id", "size", "bitmap"))
    return ids.to_numpy(), sizes.to_numpy(), bitmaps.flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)


def _folded(bitmaps: np.ndarray, width: int) -> np.ndarray:
    return bitmaps if bitmaps.shape[1] == width else bitmaps[:, :width] ^ bitmaps[:, width:]


def _compare_blocks(batches):
    """(a, b) of the pairs between two blocks whose bitmaps allow a link."""
    for batch in batches:
        for one, two in zip(batch["members_x"], batch["members_y"], strict=True):
            (ids, sizes, bitmaps), (other_ids, other_sizes, others) = _members(one), _members(two)
            width = min(bitmaps.shape[1], others.shape[1])
            others = _folded(others, width)
            found = []
            for i, bitmap in enumerate(_folded(bitmaps, width)):
                at = np.flatnonzero(7 * np.bitwise_count(others ^ bitmap).sum(axis=1, dtype=np.int64) <= sizes[i] + other_sizes)
                if len(at):
                    found.append((np.minimum(ids[i], other_ids[at]), np.maximum(ids[i], other_ids[at])))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["a", "b"])


def link_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): the least doc_id that links reach from each document.

    A document of fewer than five words has its whole sequence as its only shingle. One
    without words is linked with nothing. Equal documents are one set, whatever their
    number.
    """
    documents = documents.select("doc_id", "text").where("doc_id is not null")
    sets = cut_lineage(shingle_sets(documents))
    # pivots are found where the rows of a tile already are, before they are written
    tiles = _tiles(documents, shingle_frequencies(documents)).withColumn("component", F.col("set_id"))
    open_tiles, links = cut_lineage(_with_pivots(tiles, 0)), None
    one = sets.where("set_id is not null").groupBy("set_id").agg(F.min(F.struct("doc_id", "size", "bitmap")).alias("one")).select("set_id", "one.*")
    one = one.join(open_tiles.select("set_id").distinct(), "set_id", "left_semi")
    # every round joins pairs to these bitmaps, so they are dealt once
    one = one.repartition(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), "set_id").persist(StorageLevel.DISK_ONLY)
    for number in range(1, ROUNDS + 1):
        pairs = open_tiles.where("pivot is not null").select(F.col("set_id").alias("x"), F.col("size").alias("size_x"), F.col("pivot").alias("y"), F.col("pivot_size").alias("size_y"))
        found = _links(_meeting(pairs), one, documents)
        links = found if links is None else links.union(found)
        labels = components(links)
        open_tiles = _open_tiles(open_tiles, labels)
        open_tiles = cut_lineage(_with_pivots(open_tiles, number) if number < ROUNDS else open_tiles)
        if found.isEmpty():
            break

    meet = cut_lineage(_meeting_components(open_tiles))
    met = meet.select(F.explode(F.array("component_x", "component_y")).alias("component")).distinct()
    blocks = cut_lineage(_blocks(open_tiles.join(met, "component", "left_semi"), one))
    for n in "xy":
        meet = meet.join(blocks.withColumnsRenamed({c: f"{c}_{n}" for c in blocks.columns}), f"component_{n}")
    meet = meet.where("4 * large_x >= 3 * small_y and 4 * large_y >= 3 * small_x and 2 * width_x >= width_y and 2 * width_y >= width_x")
    more = _links(meet.select("members_x", "members_y").mapInArrow(_compare_blocks, "a long, b long"), one, documents)
    if more.limit(1).count():
        labels = components(links.union(more))
    one.unpersist()

    grouped = sets.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "component", "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """One document of each group of near copies, the one with the least doc_id; all columns unchanged."""
    copies = link_documents(documents).where("component_id != doc_id").select("doc_id")
    return documents.join(copies, "doc_id", "left_anti")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return link_documents(spark.read.parquet(table_path(tables_dir, "documents")))
