"""Near duplicates among embedding vectors, found by counting collisions on sorted projections.

Vectors are projected on many random lines. In each set of orthogonal lines a vector is looked
for on the line where it lies furthest out, since few others lie there, and it collides with the
vectors whose value on that line is in a window around its own. Similar vectors collide in many
sets, others in hardly any. Pairs that collide in both sets of some couple are counted, and
those with enough collisions in all sets are verified with their exact cosine. The number of
sets and the least count follow from the recall that is asked for.

Vectors of one cell (both lines of a couple) are sorted by their first value, and each is compared
with those that follow it in its window. A cell with many vectors is dealt in blocks, and each pair
of blocks is a piece of work of its own. What leaves a task is a row per vector: how many links it
has and a smaller vector that links lead to. Pairs are never written.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.corpus import python_session, stored
from feedwright.llm.textarrays import mix
from feedwright.operators.components import component_labels
from feedwright.session import checkpoint_root
from feedwright.sources.tables import table_path

LEAST_COSINE = 0.93
# Share of pairs exactly at the least cosine that may be missed by the couples, and by the count.
MISSED = 5e-4
# Lines of a set at most; fewer if the vectors have fewer dimensions.
MOST_LINES = 64
# Vectors of a cell that are compared in one piece of work.
BLOCK = 2048
SKETCH = "first long, hash long, check long, copies long, cells array<long>, vector binary, ends binary, places binary"
# Rows compared at a time, and pairs of them that are held at a time.
ROWS, PAIRS = 20_000, 50_000


class Projections:
    """Random lines for vectors of one length, and how many collisions similar vectors have."""

    def __init__(self, size: int, cosine: float):
        rng = np.random.Generator(np.random.PCG64(size))
        self.lines = min(size, MOST_LINES)
        # Two similar vectors differ on a line by a normal value of this deviation, about.
        self.window = 4 * math.sqrt((2 - 2 * cosine) / size)

        def one_set() -> np.ndarray:
            return np.linalg.qr(rng.standard_normal((size, self.lines)))[0]

        # Pairs at the least cosine, to measure how often they collide.
        a, b = rng.standard_normal((2, 4000, size))
        a /= np.linalg.norm(a, axis=1)[:, None]
        b -= np.sum(a * b, axis=1)[:, None] * a
        b /= np.maximum(np.linalg.norm(b, axis=1), 1e-300)[:, None]
        sets = [one_set()]
        first, second = self._furthest(a, sets[0]), self._furthest(cosine * a + math.sqrt(1 - cosine**2) * b, sets[0])
        chance = min(1 - 1e-6, max(0.05, float(np.mean(self.collide(*first, *second)))))
        self.couples = math.ceil(math.log(MISSED) / math.log(1 - chance**2))
        n = 2 * self.couples
        odds = np.cumsum([math.comb(n, k) * chance**k * (1 - chance) ** (n - k) for k in range(n + 1)])
        self.least_count = max(2, int(np.searchsorted(odds, MISSED)))
        self.sets = sets + [one_set() for _ in range(n - 1)]

    @staticmethod
    def _furthest(vectors: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = vectors @ lines
        line = np.abs(values).argmax(axis=1)
        value = values[np.arange(len(values)), line]
        return (2 * line + (value < 0)).astype(np.int16), value.astype(np.float32)

    def collide(self, end_a: np.ndarray, value_a: np.ndarray, end_b: np.ndarray, value_b: np.ndarray) -> np.ndarray:
        return (end_a == end_b) & (np.abs(value_a - value_b) <= self.window)

    def places(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """In each set, the end of the line where a vector lies furthest out, and its value there."""
        found = [self._furthest(vectors, lines) for lines in self.sets]
        return np.stack([end for end, _ in found], axis=1), np.stack([value for _, value in found], axis=1)


@cache
def projections(size: int, cosine: float) -> Projections:
    """This worker's lines for vectors of one length; every worker has the same."""
    return Projections(size, cosine)


def unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of usable vectors and the vectors at length one, those of one size at a time."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        values = column.take(pa.array(rows)).flatten().cast(pa.float64()).fill_null(np.nan)
        vectors = values.to_numpy(zero_copy_only=False).reshape(-1, size)
        with np.errstate(all="ignore"):
            largest = np.abs(vectors).max(axis=1)
            good = np.isfinite(largest) & (largest > 0)
            vectors = vectors[good] / largest[good, None]  # first, so that squares of huge values stay finite
        yield rows[good], vectors / np.linalg.norm(vectors, axis=1)[:, None]


def sketches(classes: DataFrame, cosine: float) -> DataFrame:
    """The usable vectors with their cells and places: what comparing them takes.

    ``cells`` holds a key for each couple of sets, made of the label and both ends.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = mix(batch.column(2).cast(pa.int64()).to_numpy(zero_copy_only=False).view(np.uint64))
            for rows, vectors in unit_vectors(batch.column(4)):
                lines = projections(vectors.shape[1], cosine)
                ends, values = lines.places(vectors)
                couple = np.arange(lines.couples, dtype=np.uint64) + np.uint64(vectors.shape[1] << 16)
                cells = mix(labels[rows, None] + mix(couple)[None, :])
                cells = mix(cells + (ends[:, ::2].astype(np.uint64) << np.uint64(16)) + ends[:, 1::2].astype(np.uint64))
                cuts = np.arange(0, cells.size + 1, lines.couples, dtype=np.int32)
                kept = batch.select([0, 1, 5, 3]).take(pa.array(rows))
                binary = [pa.array([x.tobytes() for x in part], pa.binary()) for part in (vectors, ends, values)]
                columns = [*kept.columns, pa.ListArray.from_arrays(pa.array(cuts), pa.array(cells.view(np.int64).reshape(-1))), *binary]
                yield pa.RecordBatch.from_arrays(columns, SKETCH.replace(",", "").split()[::2])

    return classes.select("first", "hash", "label", "copies", "embedding", "check").mapInArrow(sketch, SKETCH)


def dealt(found: DataFrame, block: int = BLOCK) -> DataFrame:
    """A row for each cell of a vector, and in large cells for each pair of blocks.

    ``left`` and ``right`` are the two blocks; ``own`` tells which of the two the vector is in.
    """
    rows = found.select("*", F.posexplode("cells").alias("couple", "cell")).drop("cells", "check")
    large = rows.groupBy("couple", "cell").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")).where("blocks > 1")
    rows = rows.join(large, ["couple", "cell"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("first", "hash"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    return rows.withColumn("left", F.least("own", "other")).withColumn("right", F.greatest("own", "other")).drop("other")


def whole_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of sorted batches, cut only between pieces of work."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= ROWS:
            table = pa.Table.from_batches(held)
            new = np.flatnonzero(changes(table))
            if len(new) > 1:
                yield table.slice(0, int(new[-1]))
                held = table.slice(int(new[-1])).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def changes(table: pa.Table) -> np.ndarray:
    """True at the first row of every piece of work."""
    new = np.zeros(len(table), bool)
    new[:1] = True
    for name in ("couple", "cell", "left", "right"):
        values = table[name].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return new


def stacked(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """Binary values of one length as rows of an array."""
    data = table[name].combine_chunks()
    return np.frombuffer(b"".join(data.to_pylist()), kind).reshape(len(table), -1)


def links(table: pa.Table, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that are similar enough and that no earlier couple compares."""
    couple, own, left, right = (table[name].to_numpy() for name in ("couple", "own", "left", "right"))
    piece = np.cumsum(changes(table))
    vectors = table["vector"].combine_chunks()
    lengths = np.diff(np.frombuffer(vectors.buffers()[1], np.int32)[vectors.offset : vectors.offset + len(vectors) + 1]) // 8
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for size in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == size)
        part = table.take(pa.array(rows))
        lines = projections(size, cosine)
        units, ends, places = (stacked(part, *x) for x in (("vector", np.float64), ("ends", np.int16), ("places", np.float32)))
        first = places[np.arange(len(rows)), 2 * couple[rows]]
        order = np.lexsort((first, piece[rows]))
        rows, units, ends, places, first = rows[order], units[order], ends[order], places[order], first[order]
        a = np.arange(len(rows))
        for step in range(1, len(rows)):
            a = a[a + step < len(rows)]
            # Later rows lie further away, so a row that has left its window needs no more steps.
            a = a[(piece[rows[a]] == piece[rows[a + step]]) & (first[a + step] - first[a] <= lines.window)]
            if not len(a):
                break
            for at in range(0, len(a), PAIRS):
                i = a[at : at + PAIRS]
                i = i[(left[rows[i]] == right[rows[i]]) | (own[rows[i]] != own[rows[i + step]])]
                together = lines.collide(ends[i], places[i], ends[i + step], places[i + step])
                both = together[:, ::2] & together[:, 1::2]
                new = both.any(axis=1) & (both.argmax(axis=1) == couple[rows[i]]) & (together.sum(axis=1) >= lines.least_count)
                i = i[new]
                i = i[np.einsum("ij,ij->i", units[i], units[i + step]) >= cosine]
                if len(i):
                    found.append((rows[i], rows[i + step]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def smallest_reached(n: int, a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows, the smallest id that the links (a, b) lead to."""
    label = ids.copy()
    while True:
        before = label.copy()
        np.minimum.at(label, a, before[b])
        np.minimum.at(label, b, label[a])
        if (label == before).all():
            return label


def linked(found: DataFrame, cosine: float, block: int = BLOCK) -> DataFrame:
    """For each vector with links, in parts: first, hash, links and ``low``, a vector that it is linked with."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_pieces(batches):
            a, b = links(table, cosine)
            copies, ids = table["copies"].to_numpy(), table["first"].to_numpy()
            count = np.bincount(a, copies[b], len(table)) + np.bincount(b, copies[a], len(table))
            some = np.flatnonzero(count)
            low = smallest_reached(len(table), a, b, ids)
            columns = [ids[some], table["hash"].to_numpy()[some], count[some].astype(np.int64), low[some]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["first", "hash", "links", "low"])

    keys = ["couple", "cell", "left", "right"]
    work = dealt(found, block).repartition(*keys).sortWithinPartitions(*keys)
    return work.mapInArrow(compare, "first long, hash long, links long, low long")


def similar_vectors(vectors: DataFrame, cosine: float = LEAST_COSINE, block: int = BLOCK) -> DataFrame:
    """Near duplicates of every vector: vec_id, n_links, component_id and kept.

    ``vectors`` has vec_id, embedding (an array of numbers) and label. Two vectors are linked if
    they have the same label and length and a cosine of at least ``cosine`` in double precision.
    ``n_links`` counts the linked vectors, ``component_id`` is the smallest vec_id that links lead
    to, and only that one is kept. A pair that is exactly as similar as asked for is found with a
    probability of 99.9 percent, and more similar ones almost surely; no other pair is linked.

    Null, empty and zero vectors, those with null or infinite values or NaN, and those without a
    label are linked with nothing. There is one row per row of ``vectors``. Repeated rows are
    linked with each other; rows that share a vec_id are one vertex for ``component_id``. Rows
    with a null vec_id are left out.
    """
    python_session(vectors.sparkSession)
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.col("label").cast("long").alias("label"))
    rows = rows.where("vec_id IS NOT NULL").withColumn("hash", F.xxhash64("embedding", "label")).withColumn("check", F.xxhash64(F.lit(1), "embedding"))
    same = rows.where("label IS NOT NULL AND embedding IS NOT NULL").groupBy("label", "hash", "check")
    classes = same.agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"))
    found = stored(sketches(classes, cosine), "vector-sketches")
    parts = stored(linked(found, cosine, block), "vector-links")
    labels = component_labels(parts.select("first", "low"), "first", "low").withColumnRenamed("vertex", "first")
    counts = parts.groupBy("first", "hash").agg(F.sum("links").alias("links"))
    groups = found.select("first", "hash", "check", "copies").join(counts, ["first", "hash"], "left").join(labels, "first", "left")
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    groups = groups.select("hash", "check", F.coalesce("component", "first").alias("component"), n_links.alias("links"))
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id", "hash", "check").join(groups, ["hash", "check"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among the embeddings of each label."""
    return similar_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
