"""Near-duplicate documents: an exact Jaccard join on word shingles.

A document's set holds the hashes of its runs of five words (lower case).  Two documents
link when their sets have a Jaccard similarity of at least 80 %; components of links are
groups of near duplicates.  Documents with equal sets share one node from the start.

Candidates come from prefixes of token combinations.  All sets are sorted by one order,
rare shingles first.  If two sets link, few tokens of either are missing in the other, so
they meet in a short prefix.  Rare tokens are indexed one by one.  Frequent ones are split
into classes and indexed in pairs of one class, with a prefix that is as much longer as pairs
need; a passage that thousands of documents share then brings few of them together.

A group of near copies isn't compared pair by pair.  In each index entry the node with most
frequent shingles (what all copies derive from) is the pivot, and each node is first
checked against one pivot.  Nodes that this leaves in different components are compared
with the rest of their entries: a bitmap bounds the similarity, and exact sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import schema_of
from tillroll.llm.words import mix, ngram_hashes, word_hashes

SHINGLE = 5
#: Least similarity in per cent.
SIMILAR = 80
#: Frequent shingles that are told apart at most, and how often one must stand in a batch to be counted.
FREQUENT, LEAST_COUNT = 100_000, 8
#: Sets below this size index frequent shingles one by one, too.
SMALL = 16
#: Bits of a set's parity bitmap, and of the filter that finds the few texts whose sets are compared.
BITS, FILTER_BITS = 2048, 1 << 23

PROFILE = "doc_id long, node long, n int, bits binary, shingle long, count long"
ENTRIES = "entry long, rank int, node long, n int"
SHARED = "entry long, node long, n int, pivot long, pivot_n int"


def shingles(text: str | None) -> np.ndarray:
    """The sorted shingle hashes of a text; a text of fewer words is one shingle as a whole."""
    words = word_hashes((text or "").encode().lower())
    return np.unique(ngram_hashes(words, min(SHINGLE, len(words)))) if len(words) else words


def node_of(tokens: np.ndarray) -> int:
    """One number for a set."""
    with np.errstate(over="ignore"):
        return int(mix(np.array([mix(tokens).sum() + np.uint64(len(tokens))], np.uint64)).view(np.int64)[0])


def parity_bits(tokens: np.ndarray) -> bytes:
    """For each residue of the hashes, whether an odd number of tokens has it."""
    odd = np.bincount((tokens % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def may_link(n: np.ndarray, bits: np.ndarray, other_n: np.ndarray, other_bits: np.ndarray) -> np.ndarray:
    """False where size or bitmaps rule a link out: sets differ in at least as many tokens as their bitmaps in bits."""
    differ = np.bitwise_count(bits ^ other_bits).sum(axis=-1, dtype=np.int64)
    fits = 100 * np.minimum(n, other_n).astype(np.int64) >= SIMILAR * np.maximum(n, other_n)
    return fits & (differ * (100 + SIMILAR) <= (n.astype(np.int64) + other_n) * (100 - SIMILAR))


def _is_frequent(tokens: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Mask of the tokens that stand in a sorted array."""
    if not len(frequent):
        return np.zeros(len(tokens), bool)
    return frequent[np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)] == tokens


def least_common(n: np.ndarray | int) -> np.ndarray | int:
    """Entries that a set of this size shares with each set it links to.

    More than one, so that large sets which meet in a passage or by chance aren't compared.
    """
    return 1 + n // 50


def _classes(n: int) -> int:
    """Classes of frequent shingles for sets of about this size: about three prefix tokens fall into each."""
    return max(1, n // 10)


def index_entries(tokens: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """What a set is indexed by: sets that link have at least ``least_common`` of the smaller in common."""
    n = len(tokens)
    need = n - -(-n * SIMILAR // 100) + int(least_common(n))
    order = mix(tokens)
    often = _is_frequent(tokens, frequent)
    rare = np.sort(order[~often])[:need]
    if len(rare) == need:
        return rare
    common, out = np.sort(order[often]), [rare]
    sizes = {1 << size.bit_length() - 1 for size in (-(-n * SIMILAR // 100), n)}
    sizes |= {1 << k for k in range(min(sizes).bit_length(), max(sizes).bit_length() - 1)}
    for size in sizes:
        if size < SMALL:
            out.append(common[: need - len(rare)])
            continue
        own = mix(common + np.uint64(size)) % np.uint64(_classes(size))
        again = np.ones(len(common), bool)
        again[np.unique(own, return_index=True)[1]] = False
        stop = int(np.searchsorted(np.cumsum(again), need - len(rare))) + 1
        by_class = np.argsort(own[:stop], kind="stable")
        token, group = common[:stop][by_class], own[:stop][by_class]
        for step in range(1, stop):
            same = group[step:] == group[:-step]
            if not same.any():
                break
            with np.errstate(over="ignore"):
                out.append(mix(token[:-step][same] * np.uint64(3) + mix(token[step:][same]) + np.uint64(size)))
    return np.unique(np.concatenate(out))


def _profile(texts: DataFrame) -> DataFrame:
    """Each document's node and set size, and how often shingles stand in different sets of a batch."""
    types = pa.schema([("doc_id", pa.int64()), ("node", pa.int64()), ("n", pa.int32()), ("bits", pa.binary()), ("shingle", pa.int64()), ("count", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, bits, sets = [], [], [], {}
            for text in batch.column(1):
                tokens = shingles(text.as_py())
                nodes.append(node_of(tokens) if len(tokens) else None)
                sizes.append(len(tokens))
                bits.append(parity_bits(tokens))
                sets[nodes[-1]] = tokens
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32()), pa.array(bits, pa.binary()), *(pa.nulls(len(batch), pa.int64()) for _ in range(2))], schema=types)
            found = np.concatenate(list(sets.values())) if sets else np.empty(0, np.uint64)
            found.sort()
            # A sorted value that equals the one some places on stands at least that often.
            found, count = np.unique(found[: 1 - LEAST_COUNT][found[LEAST_COUNT - 1 :] == found[: 1 - LEAST_COUNT]], return_counts=True)
            found, count = found.view(np.int64), count + LEAST_COUNT - 1
            yield pa.RecordBatch.from_arrays([pa.nulls(len(found), t) for t in types.types[:4]] + [pa.array(found), pa.array(count, pa.int64())], schema=types)

    return texts.mapInArrow(run, PROFILE)


def _entries(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Index entries of each distinct set of a batch."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)
    types = pa.schema([("entry", pa.int64()), ("rank", pa.int32()), ("node", pa.int64()), ("n", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, rows = set(), []
            for text in batch.column(1):
                tokens = shingles(text.as_py())
                if not len(tokens) or (node := node_of(tokens)) in seen:
                    continue
                seen.add(node)
                entries = index_entries(tokens, shared.value)
                often = int(_is_frequent(tokens, shared.value).sum())
                rows.append((entries.view(np.int64), *(np.full(len(entries), v, t) for v, t in ((-1000 * often // len(tokens), np.int32), (node, np.int64), (len(tokens), np.int32)))))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], schema=types)

    return texts.mapInArrow(run, ENTRIES)


def _shared(entries: DataFrame) -> DataFrame:
    """Entries of more than one node, each with the entry's pivot.  Sorted rows are read as a stream."""
    types = pa.schema([("entry", pa.int64()), ("node", pa.int64()), ("n", pa.int32()), ("pivot", pa.int64()), ("pivot_n", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # entry, node, and the entry's pivot and its size
        for batch in batches:
            if not len(batch):
                continue
            entry, node, n = (batch.column(k).to_numpy() for k in (0, 2, 3))
            before = last or (~entry[0], 0, 0, 0)
            opens = entry != np.concatenate(([before[0]], entry[:-1]))
            new = opens | (node != np.concatenate(([before[1]], node[:-1])))
            at = np.maximum.accumulate(np.where(opens, np.arange(len(entry)), -1))
            pivot, pivot_n = np.where(at < 0, before[2], node[at]), np.where(at < 0, before[3], n[at])
            keep = new & ~opens
            last = entry[-1], node[-1], pivot[-1], pivot_n[-1]
            yield pa.RecordBatch.from_arrays([pa.array(c[keep], f.type) for c, f in zip((entry, node, n, pivot, pivot_n), types)], schema=types)

    return entries.repartition("entry").sortWithinPartitions("entry", "rank", "node").mapInArrow(run, SHARED)


def _sets(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """``node`` and its set for the texts of the chosen ids.

    Sets are made where the texts are read, so no text moves.  A filter of fixed size leaves out
    most texts that aren't chosen; the join drops the rest.
    """
    place = F.pmod("doc_id", F.lit(FILTER_BITS))
    found = chosen.groupBy((place / 8).cast("int").alias("at")).agg(F.bit_or(F.pow(F.lit(2), place % 8).cast("int")).alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(np.unpackbits(bits, bitorder="little").tobytes())
    types = pa.schema([("doc_id", pa.int64()), ("node", pa.int64()), ("tokens", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = np.frombuffer(shared.value, bool)
        for batch in batches:
            batch = batch.filter(pa.array(chosen[batch.column(0).to_numpy() % FILTER_BITS]))
            sets = [shingles(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(node_of, sets), pa.int64()), pa.array((x.tobytes() for x in sets), pa.binary())], schema=types)

    return texts.mapInArrow(run, "doc_id long, node long, tokens binary").join(chosen, "doc_id").select("node", "tokens")


def _sets_of_pairs(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """The sets of all nodes in some pairs."""
    members = pairs.select(F.col("a").alias("node")).unionAll(pairs.select("b")).distinct()
    chosen = _stored(nodes.join(members, "node").select("doc_id"), f"{folder}/chosen")
    return _stored(_sets(texts, chosen).dropDuplicates(["node"]), f"{folder}/sets")


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column(2), batch.column(3)):
                both = np.concatenate([np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y)])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                good.append(100 * common >= SIMILAR * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    one = sets.select(F.col("node").alias("a"), F.col("tokens").alias("x"))
    other = sets.select(F.col("node").alias("b"), F.col("tokens").alias("y"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def _with_pivots(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Those pairs ``a``, ``b`` that sizes and bitmaps don't rule out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, other_n = (batch.column(k).to_numpy() for k in (2, 3))
            bits, other_bits = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint64).reshape(len(batch), -1) for k in (4, 5))
            yield batch.select([0, 1]).filter(pa.array(may_link(n, bits, other_n, other_bits)))

    one = nodes.select(F.col("node").alias("a"), F.col("n").alias("n1"), F.col("bits").alias("bits1"))
    other = nodes.select(F.col("node").alias("b"), F.col("n").alias("n2"), F.col("bits").alias("bits2"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "n1", "n2", "bits1", "bits2").mapInArrow(run, "a long, b long")


def _open_pairs(rows: DataFrame) -> DataFrame:
    """Pairs of one entry that lie in different components and may be similar.

    Rows are ``entry``, ``later`` (in the pivot's component), ``node``, ``part`` (component), ``n``
    and ``bits``.  Small entries are compared all at once.  Of a large one, the nodes outside
    the pivot's component come first and are held; all others stream past them.
    """

    def pairs_of(nodes: np.ndarray, others: np.ndarray, n: np.ndarray, other_n: np.ndarray) -> np.ndarray:
        return np.stack((np.minimum(nodes, others), np.maximum(nodes, others), least_common(np.minimum(n, other_n))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry, held = None, []
        for batch in batches:
            if not len(batch):
                continue
            entries, later, node, part, n = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(5))
            bits = np.frombuffer(b"".join(batch.column(5).to_pylist()), np.uint64).reshape(len(batch), -1)
            edges = np.concatenate(([0], np.flatnonzero(entries[1:] != entries[:-1]) + 1, [len(entries)]))
            sizes = np.diff(edges)
            small = sizes <= SMALL
            small[[0, -1]] = False  # these may go on in another batch
            out = [np.empty((3, 0), np.int64)]
            rows = np.flatnonzero(np.repeat(small, sizes))
            for step in range(1, SMALL):
                one, other = rows[step:], rows[:-step]
                same = entries[one] == entries[other]
                same &= part[one] != part[other]
                one, other = one[same], other[same]
                near = may_link(n[one], bits[one], n[other], bits[other])
                out.append(pairs_of(node[one[near]], node[other[near]], n[one[near]], n[other[near]]))
            for a, b in zip(edges[:-1][~small].tolist(), edges[1:][~small].tolist()):
                if entries[a] != entry:
                    entry, held = entries[a], []
                outside = a + np.flatnonzero(~later[a:b])
                held += zip(node[outside], part[outside], n[outside], bits[outside])
                for its_node, its_part, its_n, its_bits in held:
                    near = (part[a:b] != its_part) & may_link(n[a:b], bits[a:b], its_n, its_bits)
                    out.append(pairs_of(node[a:b][near], its_node, n[a:b][near], its_n))
            found, times = np.unique(np.concatenate(out, axis=1), axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (*found, times)], names=["a", "b", "least", "times"])

    found = rows.repartition("entry").sortWithinPartitions("entry", "later").mapInArrow(run, "a long, b long, least long, times long")
    return found.groupBy("a", "b", "least").agg(F.sum("times").alias("times")).where("times >= least").select("a", "b")


def components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``part``, the smallest node that links lead to; nodes without links have no row.

    Each round points every node's larger neighbours, then its smaller ones, to the smallest
    of them, so the number of rounds grows with the logarithm of a component's size.
    """
    def to_least(edges: DataFrame, larger: bool) -> DataFrame:
        least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        kept = edges.join(least, "u")
        kept = kept.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")) if larger else kept.select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(least.select("u", F.col("m").alias("v")))
        return kept.where("u != v").distinct()

    edges = _stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), f"{folder}/0")
    step, before = 0, None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()) != before:
        before, step = now, step + 1
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = _stored(to_least(to_least(both, True), False), f"{folder}/{step}")
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("part"))
    return stars.unionAll(stars.select(F.col("part").alias("node"), "part").distinct())


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    """The rows, written once and read again."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def near_duplicates(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    NULL and empty texts have no shingles and stay alone.  Repeated rows each get a row, and
    rows without an id are left out.  ``folder`` is a new shared folder.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    profile = _stored(_profile(texts), f"{folder}/profile")
    sets_of = profile.where("doc_id IS NOT NULL").select("doc_id", "node", "n")
    one_each = F.min_by(F.struct("n", "bits"), "doc_id").alias("set")
    nodes = profile.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"), one_each).select("node", "doc_id", "set.*")
    counts = profile.where("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("count").alias("count"))
    frequent = counts.orderBy(F.desc("count"), "shingle").limit(FREQUENT).select("shingle").toPandas()["shingle"].to_numpy()
    shared = _stored(_shared(_entries(texts, np.sort(frequent.astype(np.int64).view(np.uint64)))), f"{folder}/entries")

    near = f"100 * least(n, pivot_n) >= {SIMILAR} * greatest(n, pivot_n)"
    # The same number as ``least_common`` gives.
    least = F.expr("1 + least(n, pivot_n) div 50")
    first = shared.where(near).groupBy("node", "pivot", least.alias("least")).count().where("count >= least").groupBy("node").agg(F.max_by("pivot", F.struct("count", "pivot")).alias("pivot"))
    pairs = _stored(_with_pivots(first.select(F.col("pivot").alias("a"), F.col("node").alias("b")), nodes), f"{folder}/pairs")
    links = _stored(_links(pairs, _sets_of_pairs(pairs, nodes, texts, f"{folder}/first")), f"{folder}/links")

    parts = components(links, f"{folder}/parts")
    all_rows = shared.select("entry", "node", "pivot").unionAll(shared.select("entry", F.col("pivot").alias("node"), "pivot").distinct())
    placed = all_rows.join(parts, "node", "left").join(parts.select(F.col("node").alias("pivot"), F.col("part").alias("main")), "pivot", "left")
    placed = placed.select("entry", "node", F.coalesce("part", "node").alias("part"), (F.coalesce("part", "node") == F.coalesce("main", "pivot")).alias("later"))
    placed = _stored(placed, f"{folder}/placed")
    still_open = placed.join(placed.where("NOT later").select("entry").distinct(), "entry", "left_semi")
    still_open = still_open.join(nodes.select("node", "n", "bits"), "node").select("entry", "later", "node", "part", "n", "bits")
    pairs = _stored(_open_pairs(still_open), f"{folder}/open")
    sets = _sets_of_pairs(pairs, nodes, texts, f"{folder}/more")
    # Links join components, which settles most other pairs: check a few for each node, then more.
    step, few = 0, 1
    while not pairs.isEmpty():
        ranked = _stored(pairs.withColumn("place", F.row_number().over(Window.partitionBy("b").orderBy("a"))), f"{folder}/more/{step}/pairs")
        more = _stored(_links(ranked.where(F.col("place") <= few).select("a", "b"), sets), f"{folder}/more/{step}/links")
        links = links.unionAll(more)
        parts = components(links, f"{folder}/more/{step}/parts")
        one, other = (parts.select(F.col("node").alias(c), F.col("part").alias(f"part_{c}")) for c in "ab")
        left = ranked.where(F.col("place") > few).join(one, "a", "left").join(other, "b", "left")
        pairs = _stored(left.where("coalesce(part_a, a) != coalesce(part_b, b)").select("a", "b"), f"{folder}/more/{step}/open")
        step, few = step + 1, few * 8

    grouped = sets_of.groupBy("node").agg(F.min("doc_id").alias("first_id")).join(parts, "node", "left").withColumn("part", F.coalesce("part", "node"))
    # Stored before the join, so that a component with a large share of the rows can be split there.
    grouped = _stored(grouped, f"{folder}/grouped")
    least = _stored(grouped.groupBy("part").agg(F.min("first_id").alias("component_id")), f"{folder}/least")
    named = grouped.join(least, "part").select("node", "component_id")
    return sets_of.join(named, "node", "left").select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document (the smallest id) of each group of near duplicates.

    Documents without words and rows without an id stay; of a kept document's repeated rows, all do.
    """
    groups = near_duplicates(docs, folder, id_col, text_col)
    return docs.join(groups.where("doc_id != component_id").select(F.col("doc_id").alias(id_col)), id_col, "left_anti")
