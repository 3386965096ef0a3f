"""Near-duplicate embeddings by binary codes, multi-index Hamming tables and exact reranking.

1. Equal vectors form one class with a weight.
2. Iterative quantisation learns rotations of the principal axes, on a bounded sample, such that
   the signs of the rotated coordinates keep neighbours together. Every vector gets its codes.
3. Runs of code bits are the keys of several hash tables. Vectors that share a key and whose first
   codes differ in few bits are tied together. Key length and table count follow from the number
   of vectors and from the angles that pairs at the threshold have as seen from the centre, so
   such a pair meets with a chance of 0.99 also where all vectors share a direction.
4. Tied vectors form families. In each, all cosines are computed from the original vectors in
   double precision. A large family is cut into blocks, and every two blocks meet in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import LINKS, components
from tallyhouse.llm.stages import run_starts, whole_keys, write_stage

#: Vectors on which the rotations are learned, chosen by a hash of their id. All are encoded.
FIT_ROWS = 20_000
BLOCK_VECTORS = 4096
_SHORT_RUN = 32


def unit_vectors(vectors: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows scaled to length one, and whether each row could be scaled. Rows that are null, zero,
    not ``length`` long or not wholly finite numbers could not, and are zero."""
    sizes = np.array([-1 if n is None else n for n in vectors.value_lengths().to_pylist()])
    fits = sizes == length
    out = np.zeros((len(sizes), length))
    chosen = vectors.filter(pa.array(fits))
    if length and fits.any():
        rows = chosen.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
        largest = np.abs(rows).max(axis=1, keepdims=True)
        usable = np.isfinite(largest[:, 0]) & (largest[:, 0] > 0)
        rows = np.divide(rows, largest, where=usable[:, None], out=np.zeros_like(rows))
        norms = np.linalg.norm(rows, axis=1, keepdims=True)
        out[fits] = np.divide(rows, norms, where=norms > 0, out=np.zeros_like(rows))
        fits[fits] = usable
    return out, fits


def principal_axes(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centre of the sample and, as columns, at most 64 principal axes."""
    centre = sample.mean(axis=0)
    _, _, axes = np.linalg.svd(sample - centre, full_matrices=False)
    return centre, axes[:64].T


def learn_rotations(sample: np.ndarray, centre: np.ndarray, axes: np.ndarray, count: int, steps: int = 40) -> list[np.ndarray]:
    """``count`` projections to rotated axes; the signs of the coordinates are the code bits. Each
    starts from another random rotation and alternates between the codes of the rotated sample and
    the rotation that fits those codes best."""
    flat = (sample - centre) @ axes
    found = []
    for seed in range(count):
        turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((axes.shape[1],) * 2))[0]
        for _ in range(steps):
            u, _, v = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
            turn = (u @ v).T
        found.append(axes @ turn)
    return found


def bit_changes(sample: np.ndarray, centre: np.ndarray, axes: np.ndarray, cosine: float) -> np.ndarray:
    """For each sampled vector, the chance that a code bit differs in a partner at the threshold.

    The partner lies towards another vector of the sample. Seen from the centre its angle is wider
    than from the origin, the more so the nearer the vector is to the centre. Angles beyond a right
    one count as right ones.
    """
    side = np.roll(sample, 1, axis=0) + 1e-3 * np.random.default_rng(0).standard_normal(sample.shape)
    side -= (side * sample).sum(axis=1, keepdims=True) * sample
    norms = np.linalg.norm(side, axis=1, keepdims=True)
    side = np.divide(side, norms, where=norms > 0, out=np.zeros_like(side))
    a = (sample - centre) @ axes
    b = (cosine * sample + math.sqrt(1 - cosine**2) * side - centre) @ axes
    norms = np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
    return np.arccos(np.clip(np.divide((a * b).sum(axis=1), norms, where=norms > 0, out=np.zeros(len(a))), 0, 1)) / np.pi


def _tables(vectors: int, bits: int, changes: np.ndarray) -> tuple[int, int]:
    """Key length and number of tables for so many vectors: shorter keys need fewer tables but fill
    the buckets, and sixteen vectors more in a bucket cost about as much as a row of a table."""
    changes = np.quantile(changes, np.linspace(0, 1, 201))
    longest = min(bits, max(8, math.ceil(math.log2(max(2, vectors)))))
    found = []
    for length in range(min(8, longest), longest + 1):
        apart, tables = 1 - (1 - changes) ** length, 1
        while (apart**tables).mean() > 0.01:
            tables = math.ceil(tables * 1.05)
        found.append((tables * (1 + vectors / 2**length / 16), length, tables))
    return min(found)[1:]


def _code_radius(bits: int, changes: np.ndarray) -> tuple[int, int]:
    """Number of codes to compare, and the most bits in which a pair at the threshold differs in
    them. So many codes keep unrelated vectors, which differ in half of the bits, beyond that."""
    change = float(np.quantile(changes, 0.99))
    spread = math.sqrt(change * (1 - change))
    codes = min(16, math.ceil(((4 * spread + 3) / max(0.5 - change, 0.01)) ** 2 / bits))
    return codes, math.ceil(codes * bits * change + 4 * math.sqrt(codes * bits) * spread)


def _encode(length: int, centre: np.ndarray, rotations: list[np.ndarray], key_bits: int, tables: int, codes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, _ = unit_vectors(batch.column("embedding"), length)
            ids = batch.column("vec_id").to_numpy()
            per_code = rotations[0].shape[1] // key_bits
            weights = np.uint64(1) << np.arange(64, dtype=np.uint64)
            first = [((rows - centre) @ r >= 0) * weights[: r.shape[1]] for r in rotations[:codes]]
            flat = np.stack([x.sum(axis=1, dtype=np.uint64) for x in first], axis=1).tobytes()
            code = pa.Array.from_buffers(pa.binary(8 * codes), len(ids), [None, pa.py_buffer(flat)]).cast(pa.binary())
            for t in range(tables):
                if t % per_code == 0:
                    signs = (rows - centre) @ rotations[t // per_code] >= 0
                part = signs[:, t % per_code * key_bits :][:, :key_bits]
                key = (part * weights[:key_bits]).sum(axis=1, dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), t, np.int32)), pa.array(key.view(np.int64)), pa.array(ids), code],
                    names=["table", "key", "vec_id", "code"],
                )

    return run


def _tie_codes(radius: int):
    """Links between vectors of a bucket whose codes differ in at most ``radius`` bits; as many as
    connect them, not every pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, ["table", "key"]):
            ids = table.column("vec_id").to_numpy()
            codes = np.frombuffer(b"".join(table.column("code").to_pylist()), dtype=np.uint64).reshape(len(ids), -1)
            starts = run_starts([table.column("table").to_numpy(), table.column("key").to_numpy()])
            sizes = np.diff(np.append(starts, len(ids)))
            a, b = [], []
            place = np.repeat(starts + sizes, sizes)
            short = np.repeat(sizes <= _SHORT_RUN, sizes)
            for step in range(1, min(_SHORT_RUN, int(sizes.max()))):
                i = np.flatnonzero(short[:-step] & (np.arange(len(ids) - step) + step < place[:-step]))
                i = i[np.bitwise_count(codes[i] ^ codes[i + step]).sum(axis=1) <= radius]
                a.append(ids[i])
                b.append(ids[i + step])
            for start, size in zip(starts[sizes > _SHORT_RUN], sizes[sizes > _SHORT_RUN]):
                left, reached = np.arange(start + 1, start + size), [int(start)]
                while len(left):
                    if not reached:
                        reached.append(int(left[0]))
                        left = left[1:]
                    i = reached.pop()
                    near = np.bitwise_count(codes[left] ^ codes[i]).sum(axis=1) <= radius
                    hit, left = left[near], left[~near]
                    reached.extend(hit.tolist())
                    a.append(ids[hit])
                    b.append(np.full(len(hit), ids[i]))
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return run


def _by_length(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    """Rows whose vectors have the same length. A family is never split, as its vectors do."""
    sizes = pc.list_value_length(table.column("embedding")).to_numpy()
    lengths = np.unique(sizes).tolist()
    for length in lengths:
        yield length, (table if len(lengths) == 1 else table.filter(pa.array(sizes == length))).combine_chunks()


def _compare(cosine: float):
    """For each vector of a task: the weight of those linked with it, and the smallest id reached."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, table in chain.from_iterable(map(_by_length, whole_keys(batches, ["family", "left", "right"]))):
            keys = [table.column(k).to_numpy() for k in ("family", "left", "right")]
            ids, weight, own = (table.column(k).to_numpy() for k in ("vec_id", "weight", "own"))
            rows, _ = unit_vectors(table.column("embedding").chunk(0), length)
            starts = run_starts(keys)
            links, roots = np.zeros(len(ids), np.int64), ids.copy()
            for start, end in zip(starts, np.append(starts[1:], len(ids))):
                at = slice(start, end)
                linked = rows[at] @ rows[at].T >= cosine
                np.fill_diagonal(linked, False)
                if keys[1][start] != keys[2][start]:
                    linked &= own[at, None] != own[None, at]
                links[at] = linked @ weight[at]
                low = ids[at]
                while True:
                    new = np.minimum(low, np.where(linked, low[None], np.iinfo(np.int64).max).min(axis=1))
                    if np.array_equal(new, low):
                        break
                    low = new
                roots[at] = low
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(roots), pa.array(links)], names=["a", "b", "n"])

    return run


def _near_codes(classes: DataFrame, length: int, total: int, cosine: float) -> DataFrame:
    """Links that tie together the vectors of one length that share a key and have near codes."""
    sample = classes.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).select("embedding").toArrow()
    rows, _ = unit_vectors(sample.column("embedding").combine_chunks(), length)
    centre, axes = principal_axes(rows)
    bits, changes = axes.shape[1], bit_changes(rows, centre, axes, cosine)
    key_bits, tables = _tables(total, bits, changes)
    codes, radius = _code_radius(bits, changes)
    rotations = learn_rotations(rows, centre, axes, max(codes, math.ceil(tables / (bits // key_bits))))
    encoded = classes.mapInArrow(_encode(length, centre, rotations, key_bits, tables, codes), "table int, key long, vec_id long, code binary")
    buckets = encoded.repartition("table", "key").sortWithinPartitions("table", "key")
    return buckets.mapInArrow(_tie_codes(radius), LINKS)


def similar_embeddings(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors (vec_id, embedding, ...)``.

    Two vectors are linked if their cosine is at least ``cosine``; ``n_links`` counts the other
    vectors linked with one, equal ones included. ``component_id`` is the smallest ``vec_id``
    reachable over links; the vector that bears it is ``kept``. Vectors that are null, empty or
    zero, or hold nulls or numbers that are not finite are linked with nothing. Vectors of different
    lengths have no cosine and are never linked. Each length is searched on its own; those that only
    a block of vectors or fewer have are compared as one family instead, which finds every link.
    Other columns are ignored. An empty table gives an empty result.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = finite & F.exists("embedding", lambda x: x != 0)
    classes = vectors.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("weight"))
    classes = write_stage(classes, "vectors")

    length = F.size("embedding").alias("length")
    lengths = classes.groupBy(length).agg(F.count("*").alias("n"), F.sum("weight").alias("total"), F.min("vec_id").alias("component"))
    most = lengths.orderBy(F.desc("n"), "length").first()
    if most is None:
        ties = classes.select(F.col("vec_id").alias("node"), F.col("vec_id").alias("component"))
    else:
        searched = (F.col("n") > BLOCK_VECTORS) | (F.col("length") == most["length"])
        links = [_near_codes(classes.where(length == r["length"]), r["length"], r["total"], cosine) for r in lengths.where(searched).collect()]
        others = classes.select(F.col("vec_id").alias("node"), length).join(lengths.where(~searched), "length")
        ties = components(reduce(DataFrame.unionByName, links)).unionByName(others.select("node", "component").where("node <> component"))

    families = ties.unionByName(ties.select(F.col("component").alias("node"), "component").distinct())
    blocks = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    families = families.join(blocks, "component").select(F.col("node").alias("vec_id"), F.col("component").alias("family"), "blocks")
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks").cast("long")).cast("int")
    families = families.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    families = families.select("vec_id", "family", "own", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))
    key = ["family", "left", "right"]
    meets = classes.join(families, "vec_id").repartition(*key).sortWithinPartitions(*key)
    compared = write_stage(meets.mapInArrow(_compare(cosine), "a long, b long, n long"), "cosines")

    counts = compared.groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("n"))
    found = components(compared).withColumnRenamed("node", "first_id")
    by_class = (
        classes.withColumnRenamed("vec_id", "first_id")
        .join(counts, "first_id", "left")
        .join(found, "first_id", "left")
        .select("embedding", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("links"), F.coalesce("component", "first_id").alias("low"))
    )
    low = F.coalesce("low", "vec_id")
    return vectors.join(by_class, "embedding", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), low.alias("component_id"), (F.col("vec_id") == low).alias("kept")
    )
