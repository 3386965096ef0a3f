"""Near-duplicate documents by a forest of sorted MinHash signatures.

1. Each document becomes a set of word shingles. Documents with equal sets form one class, and
   one of them stands for it from here on.
2. The set is reduced to ``TREES`` sequences of ``DEPTH`` minimum hashes. Each sequence is one
   sort order of all documents. Neighbours with equal sequences form a run, however long it is.
3. Documents of a run are tied into one family if at least ``LEAST_EQUAL`` of all their minimum hashes
   are equal. Unlike texts that share a template also meet in runs, the more the larger the table is;
   without this step they would grow into one family of everything.
4. Inside each family the similarities are computed from the full sets. A family of more than
   ``BLOCK_SHINGLES`` shingles is cut into blocks, and every two blocks meet in one task.

With 20 orders of depth 3, a pair at a similarity of 0.8 is missed once in a million cases, whatever
the size of its family.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import words
from tallyhouse.llm.components import LINKS, components
from tallyhouse.llm.stages import run_starts, whole_keys, write_stage

TREES = 20
DEPTH = 3
BLOCK_SHINGLES = 4_000_000
_BINS = TREES * DEPTH
# At a similarity of 0.8, 48 of 60 are expected to be equal; fewer than 30 are in one of ten million cases.
LEAST_EQUAL = _BINS // 2
_STEP = np.uint64((1 << 64) // _BINS + 1)
_EDGES = np.arange(1, _BINS, dtype=np.uint64) * _STEP
# For each bin, the order in which other bins are asked for a value when it is empty.
_DETOURS = np.stack([np.random.default_rng(i).permutation(_BINS) for i in range(_BINS)])


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text: ``size`` words each, or the whole text as one
    shingle if it has fewer words. Letters A to Z count as lower case."""
    for block in words.blocks(texts, fold_case=True):
        grams, _ = block.grams(size)
        for start, end in zip(block.first[:-1].tolist(), block.first[1:].tolist()):
            n = end - start
            if n >= size:
                yield np.unique(grams[start : end - size + 1])
            elif n:
                factors = words.gram_factors(size + n, n)
                yield words.mix((block.hash[start:end] * factors).sum(keepdims=True, dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)


def _signature(shingles: np.ndarray) -> np.ndarray:
    """One minimum per bin of the hash range; an empty bin borrows from a full one, chosen by a
    fixed random order of its own, so that equal sets and similar sets keep agreeing."""
    at = np.concatenate([[0], np.searchsorted(shingles, _EDGES)])
    full = np.append(at[1:], len(shingles)) > at
    values = (words.mix(shingles[np.minimum(at, len(shingles) - 1)]) >> np.uint64(48)).astype(np.uint16)
    if not full.all():
        empty = np.flatnonzero(~full)
        source = _DETOURS[empty, full[_DETOURS[empty]].argmax(axis=1)]
        values[empty] = values[source] ^ (empty * 40503).astype(np.uint16)
    return values


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, high, low, orders = [], [], [], []
            for s in shingle_sets(batch.column("text"), size):
                counts.append(len(s))
                high.append(int(np.bitwise_xor.reduce(words.mix(s))))
                low.append(int(s.sum(dtype=np.uint64)))
                orders.append(_signature(s).tobytes() if len(s) else None)
            as_long = lambda x: pa.array(np.array(x, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), as_long(high), as_long(low), pa.array(orders, pa.binary())],
                names=["doc_id", "n_shingles", "set_high", "set_low", "orders"],
            )

    return run


def _tie_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of successive rows of a sorted task with equal values. The first and the last row also
    come out unlinked (``b`` null), to be tied to the tasks beside."""
    names = ["a", "b", "tree", "values"]
    before = first = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if before is None:
            first = batch.slice(0, 1)
        else:
            batch = pa.Table.from_batches([before, batch]).combine_chunks().to_batches()[0]
        before = batch.slice(batch.num_rows - 1)
        ids, tree = batch.column("doc_id").to_numpy(), batch.column("tree").to_numpy()
        flat = np.frombuffer(b"".join(batch.column("values").to_pylist()), dtype=np.uint16).reshape(-1, DEPTH)
        near = np.flatnonzero((flat[1:] == flat[:-1]).all(axis=1) & (tree[1:] == tree[:-1]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[near + 1]), pa.array(ids[near]), batch.column("tree").take(near), batch.column("values").take(near)],
            names=names,
        )
    for end in (first, before) if first is not None else ():
        yield pa.RecordBatch.from_arrays(
            [end.column("doc_id"), pa.nulls(1, pa.int64()), end.column("tree"), end.column("values")], names=names
        )


def like_signatures(signatures: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect exactly the rows connected by pairs with ``LEAST_EQUAL`` equal values. A row is
    compared with those that no link has reached yet."""
    left, pool = np.arange(len(signatures)), signatures
    reached: list[int] = []
    while len(left):
        if reached:
            i = reached.pop()
        else:
            i = int(left[0])
            left, pool = left[1:], pool[1:]
        hit = np.count_nonzero(pool == signatures[i], axis=1) >= LEAST_EQUAL
        if hit.any():
            for j in left[hit].tolist():
                reached.append(j)
                yield i, j
            left, pool = left[~hit], pool[~hit]


def _link_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_keys(batches, ["run"]):
        ids = table.column("doc_id").to_numpy()
        signatures = np.frombuffer(b"".join(table.column("orders").to_pylist()), dtype=np.uint16).reshape(-1, _BINS)
        starts = run_starts([table.column("run").to_numpy()])
        links = [(ids[s + i], ids[s + j]) for s, e in zip(starts, np.append(starts[1:], len(ids))) for i, j in like_signatures(signatures[s:e])]
        a, b = zip(*links) if links else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _neighbour_links(described: DataFrame) -> DataFrame:
    """``(a, b)``: documents that share all values of an order and at least ``LEAST_EQUAL`` of all."""
    rows = described.select(
        "doc_id", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.substring("orders", t * (2 * DEPTH) + 1, F.lit(2 * DEPTH)))).alias("tree", "values")
    )
    out = "a long, b long, tree int, values binary"
    order = ["tree", "values", "doc_id"]
    ties = write_stage(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_tie_neighbours, out), "neighbours")
    # Two rows per task are left to be tied: the ends of the ranges.
    ends = ties.where("b is null").select(F.col("a").alias("doc_id"), "tree", "values")
    across = ends.repartition("tree").sortWithinPartitions(*order).mapInArrow(_tie_neighbours, out)
    ties = ties.unionByName(across).where("b is not null and a <> b")
    runs = ties.select(F.xxhash64("tree", "values").alias("run"), F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    signed = runs.join(described.select("doc_id", "orders"), "doc_id")
    return signed.repartition("run").sortWithinPartitions("run").mapInArrow(_link_runs, LINKS)


def _families(links: DataFrame, sizes: DataFrame) -> DataFrame:
    """``(doc_id, family, blocks)``: documents that may have a near duplicate, and into how many
    blocks their family is cut so that two of them fit one task."""
    found = components(links)
    members = found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
    members = members.join(sizes, F.col("node") == F.col("doc_id")).select("doc_id", F.col("component").alias("family"), "n_shingles")
    weight = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    return write_stage(members.join(weight, "family").select("doc_id", "family", "blocks"), "families")


def _link_alike(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, ["family", "left", "right"]):
            keys = [table.column(k).to_numpy() for k in ("family", "left", "right")]
            starts = run_starts(keys)
            ids = table.column("doc_id").to_numpy()
            sets = list(shingle_sets(table.column("text").combine_chunks() if table.num_rows else pa.array([], pa.string()), size))
            a, b = [], []
            for start, end in zip(starts, np.append(starts[1:], len(ids))):
                for i, j in alike(sets[start:end], percent):
                    a.append(ids[start + i])
                    b.append(ids[start + j])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def alike(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect exactly the sets connected by pairs with a Jaccard similarity of at least
    ``percent``/100. A set is compared with those that no link has reached yet."""
    if len(sets) < 2:
        return
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    marked = np.zeros(codes.max() + 1 if len(codes) else 1, dtype=np.int32)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    left = np.flatnonzero(sizes > 0)
    pool = np.concatenate([codes[offsets[i] : offsets[i + 1]] for i in left]) if len(left) else codes
    reached: list[int] = []
    while len(left) or reached:
        if reached:
            i = reached.pop()
        else:
            i = int(left[0])
            pool, left = pool[sizes[i] :], left[1:]
        if not len(left):
            continue
        own = codes[offsets[i] : offsets[i + 1]]
        marked[own] = 1
        common = np.add.reduceat(marked[pool], np.concatenate([[0], np.cumsum(sizes[left])[:-1]]))
        marked[own] = 0
        hit = 100 * common >= percent * (sizes[i] + sizes[left] - common)
        if hit.any():
            for j in left[hit].tolist():
                reached.append(j)
                yield i, j
            pool, left = pool[np.repeat(~hit, sizes[left])], left[~hit]


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs (doc_id, text, ...)``.

    Documents are linked if their shingle sets have a Jaccard similarity of at least
    ``percent``/100. ``component_id`` is the smallest ``doc_id`` reachable over links, and the
    document that bears it is ``kept``. A null or wordless text has no shingles and stays by
    itself; a text shorter than a shingle is one shingle. Other columns are ignored. An empty
    table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = write_stage(
        docs.mapInArrow(_describe(shingle_words), "doc_id long, n_shingles long, set_high long, set_low long, orders binary"), "signatures"
    )
    same = ["n_shingles", "set_high", "set_low"]
    classes = described.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    first = described.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    links = write_stage(_neighbour_links(first), "neighbours")
    families = _families(links, described.select("doc_id", "n_shingles"))

    # Block b of a family meets block x in the task (family, min(b, x), max(b, x)).
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks").cast("long")).cast("int")
    meets = families.withColumn("own", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meets = meets.select("doc_id", "family", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))
    key = ["family", "left", "right"]
    # The merge join is the plan for large inputs; small ones take it too, so that costs stay in proportion.
    sets = docs.join(meets.hint("merge"), "doc_id").repartition(*key).sortWithinPartitions(*key)
    # Written before the components are sought: two Python steps in one task double its workers.
    found = components(write_stage(sets.mapInArrow(_link_alike(shingle_words, percent), LINKS), "alike"))

    grouped = classes.join(found, F.col("first_id") == F.col("node"), "left").select(*same, F.coalesce("component", "first_id").alias("component_id"))
    alone = F.coalesce("component_id", "doc_id")
    return (
        described.drop("orders")
        .join(grouped, same, "left")
        .select("doc_id", "n_shingles", alone.alias("component_id"), (F.col("doc_id") == alone).alias("kept"))
    )
