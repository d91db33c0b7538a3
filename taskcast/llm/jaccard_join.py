"""Jaccard join of whole documents on word shingles, and the groups its links form.

Two documents link when their sets of distinct five-word shingles have a Jaccard
similarity of at least 3/4. The join is exact:

1. Texts with equal sets are one node. A node's prefix is the quarter of its
   shingles (and one more) that comes first in an order shared by all nodes;
   linked nodes share a prefix shingle. Shingles that many documents hold come
   last in that order, so common passages bring nothing together.
2. Nodes with a common prefix shingle form a candidate list, cut where the next
   larger set is too large to link with the last. Hashed bitmaps of the sets bound
   each overlap from above. Nodes whose bound and sizes allow a link belong to one
   cluster: first each list compares all its nodes with one of them, then lists
   that still hold several clusters are compared in tiles ordered by size.
3. Linked nodes are thus in one cluster. Each cluster gets the shingle sets of its
   members once, and pairs that the bound allows are intersected as sorted arrays.

A tile never compares nodes that it has already joined and returns at most one
pair fewer than it has members, however many of them are alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskcast.llm.steps import connected, small_side, stored
from taskcast.llm.words import WIDTH, distinct, mix, shingle_set, text_words

#: A shingle in this share of the documents is common; at most (mean set size / share) can be.
COMMON_SHARE = 0.0002
#: Fewest bits of a bitmap. Large sets have two to four for each shingle, so that few shingles hide behind each other.
LEAST_BITS = 2048
#: Most members of one side of a tile, and shingles of one side where tiles hold whole sets.
TILE_ROWS, TILE_SHINGLES = 4096, 1_000_000
#: Bits for each shingle where sets are at hand; nearly all pairs that pass such a bound do link.
WIDE = 16
#: Documents that a task turns into sets at once.
SLICE = 1024
#: Prefix shingles that one task sorts.
TASK_ROWS = 1_000_000
#: A node's first bits hold its set's size as a band, of which each doubling has this many.
BANDS, HASH_BITS = 32, 54
#: Bits of a shingle's hash by which nodes meet. A chance meeting costs a comparison, not a wrong link.
KEY_BITS = 48
#: Sets that link are at most this many bands apart: log2(4/3) * BANDS, rounded up.
NEAR_BANDS = 14


def can_link(overlap, size_a, size_b):
    """Whether an overlap makes the similarity 3/4 or more: 4 * overlap >= 3 * union."""
    return 7 * overlap >= 3 * (size_a + size_b)


def prefix_length(size: int) -> int:
    """Two linked sets share one of the first ``size - ceil(3/4 size) + 1`` shingles of each."""
    return size - (3 * size + 3) // 4 + 1


def signature(shingles: np.ndarray, spread: int = 2) -> np.ndarray:
    """Bitmap of a set, with ``spread`` times its size in bits, rounded up to a power of two, ``LEAST_BITS`` at least."""
    bits = max(LEAST_BITS, spread << int(len(shingles) - 1).bit_length())
    flags = np.zeros(bits, np.uint8)
    flags[(shingles & np.uint64(bits - 1)).astype(np.int64)] = 1
    return np.packbits(flags, bitorder="little").view(np.uint64)


def node_name(shingles: np.ndarray) -> int:
    """Name of a set that isn't empty: the band of its size, then a hash of its shingles."""
    n = np.uint64(len(shingles))
    hashed = mix(np.bitwise_xor.reduce(mix(shingles + n), keepdims=True) + n) >> np.uint64(64 - HASH_BITS)
    band = np.uint64(int(np.log2(len(shingles)) * BANDS))
    return int(_as_long(hashed | band << np.uint64(HASH_BITS))[0])


def folded(bitmaps: np.ndarray, words: int) -> np.ndarray:
    """Bitmaps of the same sets with ``words`` 64-bit words."""
    while bitmaps.shape[-1] > words:
        half = bitmaps.shape[-1] // 2
        bitmaps = bitmaps[..., :half] | bitmaps[..., half:]
    return bitmaps


def overlap_bound(a: np.ndarray, size_a, b: np.ndarray, size_b):
    """Most shingles that sets with these bitmaps can share.

    Each bit set on one side only stands for a shingle that the other side lacks.
    """
    words = min(a.shape[-1], b.shape[-1])
    a, b = folded(a, words), folded(b, words)
    only_a = np.bitwise_count(a & ~b).sum(axis=-1, dtype=np.int64)
    only_b = np.bitwise_count(b & ~a).sum(axis=-1, dtype=np.int64)
    return np.minimum(size_a - only_a, size_b - only_b)


def _as_long(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def slices(batches: Iterable) -> Iterator:
    """The batches in pieces of ``SLICE`` rows."""
    for batch in batches:
        for first in range(0, batch.num_rows, SLICE):
            yield batch.slice(first, SLICE)


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the shingles held by about ``COMMON_SHARE`` of the documents or more.

    Every document is counted. A task reports the shingles that are frequent
    among its own documents, which a common one must be somewhere.
    """

    def count(batches: Iterable) -> Iterator:
        import pyarrow as pa

        held, docs_held = [], 0

        def frequent():
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            keep = counts >= max(4, COMMON_SHARE * docs_held)
            return pa.RecordBatch.from_pydict({"key": _as_long(keys[keep]), "n": counts[keep].astype(np.int64)})

        for batch in batches:
            for words in text_words(batch.column(0)):
                held.append(shingle_set(words))
                docs_held += 1
                if docs_held % SLICE == 0 and sum(map(len, held)) >= TASK_ROWS:
                    yield frequent()
                    held, docs_held = [], 0
        if held:
            yield frequent()

    least = max(4, COMMON_SHARE * docs.count() / 2)
    found = docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return np.sort(np.asarray(found.select("key").toArrow().column(0), np.int64).view(np.uint64))


def profiles(docs: DataFrame) -> DataFrame:
    """id, node (hash of the shingle set), size, bitmap and prefix of every document."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))

    def profile(batches: Iterable) -> Iterator:
        import pyarrow as pa

        last, seen = common.value, set()
        for batch in slices(batches):
            rows = []
            for words in text_words(batch.column(1)):
                s = shingle_set(words)
                n = len(s)
                node = node_name(s) if n else 0
                if n == 0 or node in seen:  # copies within the task need no second prefix
                    rows.append((node, n, None, None))
                    continue
                seen.add(node)
                if len(last):
                    at = np.minimum(np.searchsorted(last, s), len(last) - 1)
                    late = last[at] == s
                    first = np.concatenate([s[~late], s[late]]) if late.any() else s
                else:
                    first = s
                keys = first[: prefix_length(n)] & np.uint64((1 << KEY_BITS) - 1)
                rows.append((node, n, signature(s).tobytes(), _as_long(keys)))
            node, size, bitmap, prefix = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(node, pa.int64()), pa.array(size, pa.int64()), pa.array(bitmap, pa.binary()), pa.array(prefix, pa.list_(pa.int64()))],
                names=["id", "node", "size", "bitmap", "prefix"],
            )

    return stored(docs.select("id", "text").mapInArrow(profile, "id long, node long, size long, bitmap binary, prefix array<long>"), "profiles", compression="zstd")


def candidate_lists(profiled: DataFrame) -> DataFrame:
    """(list, node): the distinct lists of nodes that share a prefix shingle and are near in size."""

    def shared(batches: Iterable) -> Iterator:
        import pyarrow as pa

        parts = [(np.asarray(b.column(0)), np.asarray(b.column(1)).view(np.uint64)) for b in batches]
        if not parts:
            return
        keys, nodes = (np.concatenate(x) for x in zip(*parts, strict=True))
        del parts
        order = np.lexsort((nodes, keys))
        keys, nodes = keys[order], nodes[order]
        new_key = np.r_[True, keys[1:] != keys[:-1]]
        keep = new_key | np.r_[True, nodes[1:] != nodes[:-1]]
        keys, nodes = keys[keep], nodes[keep]
        bands = nodes >> np.uint64(HASH_BITS)  # ascending within a key, as nodes are
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (bands[1:] > bands[:-1] + np.uint64(NEAR_BANDS))])
        counts = np.diff(np.r_[starts, len(keys)])
        name = _as_long(mix(np.add.reduceat(mix(nodes), starts) + counts.astype(np.uint64)))
        _, once = np.unique(name, return_index=True)  # many shingles bring the same nodes together
        chosen = np.zeros(len(starts), bool)
        chosen[once] = True
        chosen &= counts > 1
        rows = np.repeat(chosen, counts)
        yield pa.RecordBatch.from_pydict({"list": np.repeat(name, counts)[rows], "node": _as_long(nodes[rows])})

    with_prefix = profiled.where(F.col("prefix").isNotNull())
    total = with_prefix.agg(F.sum(F.size("prefix"))).first()[0] or 0
    tasks = max(int(profiled.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // TASK_ROWS))
    postings = with_prefix.select(F.explode("prefix").alias("key"), "node").repartition(tasks, "key")
    return stored(postings.mapInArrow(shared, "list long, node long").distinct(), "lists")


def _bounded_pairs(batches: Iterable) -> Iterator:
    """Of single pairs (a, b, sizes, bitmaps), those that the bound allows."""
    import pyarrow as pa

    for batch in slices(batches):
        a, b, size_a, size_b, bitmap_a, bitmap_b = batch.columns
        bits = lambda x: np.frombuffer(x.as_buffer(), np.uint64)
        bound = [overlap_bound(bits(x), m, bits(y), n) for x, m, y, n in zip(bitmap_a, size_a.to_pylist(), bitmap_b, size_b.to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([a, b], names=["a", "b"]).filter(pa.array(can_link(np.array(bound), np.asarray(size_a), np.asarray(size_b))))


def joining_pairs(size, block, component, bitmaps, sets=None) -> list[tuple[int, int]]:
    """Pairs of places in a tile that join all its members that may link, or do link if ``sets`` are given.

    Members come in order of size. ``component`` says which are joined already,
    ``block`` names the side of each; a tile of two sides compares across them.
    """
    joined = np.unique(component, return_inverse=True)[1]
    two_sides = block.min() != block.max()
    words = np.array([len(b) for b in bitmaps])
    members = {w: np.flatnonzero(words == w) for w in np.unique(words)}
    of_width = {w: np.stack([bitmaps[i] for i in rows]) for w, rows in members.items()}
    # Sets of linkable sizes have bitmaps of equal or double width.
    others = {w: [(members[o], folded(of_width[o], w)) for o in (w, 2 * w) if o in members] for w in members}
    found = []
    for i in range(len(size)):
        for them, theirs in others[words[i]]:
            near = slice(int(np.searchsorted(them, i, "right")), int(np.searchsorted(size[them], size[i] * 4 / 3, "right")))
            open_ = joined[them[near]] != joined[i]
            if two_sides:
                open_ &= block[them[near]] != block[i]
            if not open_.any():
                continue
            j = them[near][open_]
            j = j[can_link(overlap_bound(bitmaps[i], size[i], theirs[near][open_], size[j]), size[i], size[j])]
            for k in j.tolist():
                if joined[k] == joined[i]:
                    continue
                if sets is not None and not can_link(len(sets[i]) + len(sets[k]) - len(distinct(np.concatenate([sets[i], sets[k]]))), size[i], size[k]):
                    continue
                found.append((i, k))
                joined[joined == joined[k]] = joined[i]
    return found


def _tiles(batches: Iterable) -> Iterator:
    """Joining pairs (a, b) of each run of rows with one (group, across, down); ``data`` is a bitmap or, if ``exact``, a set."""
    import pyarrow as pa

    held = None

    def pairs(tile):
        size, block, component, node = (np.asarray(tile.column(c)) for c in ("size", "block", "component", "node"))
        data = [np.frombuffer(x, np.uint64) for x in tile.column("data").to_pylist()]
        sets = data if tile.column("exact")[0].as_py() else None
        found = np.array(joining_pairs(size, block, component, [signature(s, WIDE) for s in data] if sets else data, sets), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_pydict({"a": node[found[:, 0]], "b": node[found[:, 1]]})

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        name = np.stack([np.asarray(held.column(c)) for c in ("group", "across", "down")])
        cuts = np.flatnonzero((name[:, 1:] != name[:, :-1]).any(axis=0)) + 1
        for start, end in zip(np.r_[0, cuts[:-1]], cuts, strict=True) if len(cuts) else ():
            yield pairs(held.slice(start, end - start))
        held = held.slice(int(cuts[-1]) if len(cuts) else 0)
    if held is not None and held.num_rows:
        yield pairs(held)


def compared(members: DataFrame, exact: bool) -> DataFrame:
    """Joining pairs (a, b) of each group, from (group, blocks, node, size, component, data).

    Members of a large group are dealt to ``blocks``; each two blocks meet in a tile.
    """
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    rows = members.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    across, down = F.least("block", "other").alias("across"), F.greatest("block", "other").alias("down")
    tiles = rows.select("group", across, down, "size", "block", "component", "node", "data", F.lit(exact).alias("exact"))
    return tiles.repartition("group", "across", "down").sortWithinPartitions("group", "across", "down", "size", "node").mapInArrow(_tiles, "a long, b long")


def clusters(nodes: DataFrame, lists: DataFrame) -> DataFrame:
    """(node, component) of nodes that may link with others; nodes that link share a component."""
    side = lambda column: nodes.select(F.col("node").alias(column), F.col("size").alias(f"size_{column}"), F.col("bitmap").alias(f"bitmap_{column}"))
    # The same centre for lists that overlap, as far as can be, so that few pairs differ.
    centres = lists.groupBy("list").agg(F.min(F.struct(F.xxhash64("node"), "node"))["node"].alias("a"))
    band = lambda column: F.shiftrightunsigned(column, HASH_BITS)
    stars = lists.join(centres, "list").select("a", F.col("node").alias("b")).where((F.col("a") != F.col("b")) & (F.abs(band("a") - band("b")) <= NEAR_BANDS))
    stars = stored(stars.distinct(), "stars")
    second = side("b").join(small_side(stored(stars.select("b").distinct(), "members")), "b", "left_semi")
    fits = 4 * F.least("size_a", "size_b") >= 3 * F.greatest("size_a", "size_b")
    stars = side("a").join(small_side(stars), "a").join(second, "b").where(fits).select("a", "b", "size_a", "size_b", "bitmap_a", "bitmap_b")
    links = stored(stars.mapInArrow(_bounded_pairs, "a long, b long"), "near")

    member = lists.join(connected(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_lists = member.groupBy("list").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
    open_lists = open_lists.where("low <> high and n > 2")  # two nodes have been compared
    rows = member.join(open_lists.select("list", F.ceil(F.col("n") / TILE_ROWS).cast("int").alias("blocks")), "list")
    rows = rows.join(nodes.select("node", "size", F.col("bitmap").alias("data")), "node").withColumnRenamed("list", "group")
    return connected(links.union(compared(rows, exact=False)))


def exact_links(docs: DataFrame, nodes: DataFrame, clustered: DataFrame) -> DataFrame:
    """Links (a, b) that join the nodes of each cluster as far as their exact sets allow."""

    def sets(batches: Iterable) -> Iterator:
        import pyarrow as pa

        for part in slices(batches):
            *kept, text = part.columns
            yield pa.RecordBatch.from_arrays([*kept, pa.array([shingle_set(w).tobytes() for w in text_words(text)], pa.binary())], names=[*part.schema.names[:-1], "data"])

    member = stored(clustered.join(nodes.select("node", "id", "size"), "node"), "members")
    sizes = member.groupBy(F.col("component").alias("group")).agg(F.greatest(F.ceil(F.sum("size") / TILE_SHINGLES), F.ceil(F.count("*") / TILE_ROWS)).cast("int").alias("blocks"))
    used = member.join(sizes, F.col("component") == F.col("group")).select("id", "group", "blocks", "node", "size", F.col("node").alias("component"))
    texts = docs.join(small_side(stored(used, "used")), "id").select("group", "blocks", "node", "size", "component", "text")
    return compared(texts.mapInArrow(sets, "group long, blocks int, node long, size long, component long, data binary"), exact=True)


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    ``component_id`` is the smallest id reachable over links, the document's own
    included. Fewer than five words are one shingle; a null text or one without
    words has none and links with nothing. Ids must be unique and not null.
    An empty table gives an empty result; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    profiled = profiles(docs)
    nodes = profiled.where("size > 0").groupBy("node").agg(F.min("id").alias("id"), F.max("size").alias("size"), F.max("bitmap").alias("bitmap"))
    nodes = stored(nodes, "nodes", compression="zstd")
    groups = connected(exact_links(docs, nodes, clusters(nodes, candidate_lists(profiled))))

    found = profiled.select("id", "node", "size").join(groups, "node", "left").withColumn("component", F.when(F.col("size") > 0, F.coalesce("component", "node")))
    found = stored(found.select("id", "size", "component"), "found")
    lowest = found.where("component is not null").groupBy("component").agg(F.min("id").alias("lowest"))
    return found.join(lowest, "component", "left").select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("lowest", "id").alias("component_id"))
