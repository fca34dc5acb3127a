"""Groups of near-duplicate documents by SetSketch registers.

A document is the set of its word shingles.  Each register of its sketch keeps the smallest of one hash function's
values over the set, on an exponentially spaced scale cut off at both ends.  Registers of similar sets agree often, so
documents that agree on a whole band of registers are candidates.  The registers of both documents then give the
likelihood of every similarity; pairs for which the wanted one is out of the question go, and so do pairs whose sets
surely differ too much by their parity bits.  The others are confirmed on their full sets.

No step lists all pairs of a large group.  Equal sets are one class from the start.  In each bucket of candidates every
class is compared with one central class first, which joins the bulk of a group by a number of comparisons in
proportion to its size.  What is left are classes on a group's fringe; they meet only those that differ from the centre
in one of the same rare shingles, which a similar set must do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm import words as w
from creditlens.llm.components import components, joined_components
from creditlens.operators.lineage import cut_lineage

# Two sets with similarity 0.8 share none of 28 bands of 4 registers in 4 of 10 million cases; at 0.85, 1 in a billion.
BANDS, ROWS = 28, 4
REGISTERS = BANDS * ROWS
# Scale of the registers: base, rate and largest value, which cover sets of any size with 16 bits.
BASE, RATE, TOP = 1.001, 20.0, (1 << 16) - 1
# Pairs go when the wanted similarity is e^20 times less likely than the best estimate.
DOUBT = 20.0
# Bits that each tell whether an odd number of a set's shingles falls on them.  Two sets differ in at least as many
# shingles as in bits, which rules out pairs for certain.
PARITY_BITS = 1024

_RANDOM = np.random.default_rng(1)
_FACTORS = _RANDOM.integers(0, 1 << 63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 1 << 63, REGISTERS, np.uint64)


def _shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text with fewer than ``size`` words is one shingle."""
    words = w.split(texts)
    hashes, at = w.rolling(words, size), w.whole(words, size)
    first = np.searchsorted(at, words.first)
    hashes = hashes[at]
    out = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
    counts = np.diff(words.first)
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        out[i] = np.array([xxhash.xxh3_64_intdigest(words.hashes[words.first[i]:words.first[i + 1]].tobytes())], np.uint64)
    return out


def _registers(sets: list[np.ndarray]) -> np.ndarray:
    """Registers of each set, as rows; those of an empty set are 0."""
    sizes = np.array([len(s) for s in sets])
    out = np.zeros((len(sets), REGISTERS), np.uint16)
    filled = np.flatnonzero(sizes)
    if len(filled):
        all_hashes = np.concatenate(sets)
        first = np.concatenate([[0], np.cumsum(sizes[filled])[:-1]])
        least = np.empty((REGISTERS, len(filled)))
        for i in range(REGISTERS):
            least[i] = np.minimum.reduceat(all_hashes * _FACTORS[i] + _SHIFTS[i], first)
        exponential = -np.log1p(-(least + 0.5) / 2.0**64.0000001) / RATE
        out[filled] = np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP).astype(np.uint16).T
    return out


def _parities(sets: list[np.ndarray]) -> np.ndarray:
    """Parity bits of each set, packed into rows of bytes."""
    out = np.zeros((len(sets), PARITY_BITS), np.uint8)
    for row, s in zip(out, sets):
        row[:] = np.bincount((s % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(out, axis=1)


def _sketch(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in w.slices(pc.fill_null(batch.column("text"), "")):
                sets = _shingle_sets(part, size)
                registers = _registers(sets)
                bands = np.zeros((len(sets), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for i in range(ROWS):
                    bands = w.mix(bands * np.uint64(1 << 17) + registers[:, i::ROWS])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(part)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                     pa.array([r.tobytes() + p.tobytes() for r, p in zip(registers, _parities(sets))], pa.binary()),
                     pa.array(list(bands.view(np.int64)), pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "digest", "sketch", "bands"])

    return sketch


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in w.slices(pc.fill_null(batch.column("text"), "")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").slice(start, len(part)),
                     pa.array([s.view(np.int64) for s in _shingle_sets(part, size)], pa.list_(pa.int64()))], ["node", "shingles"])

    return sets


def log_likelihood(more: np.ndarray, less: np.ndarray, n: np.ndarray, m: np.ndarray, similarity: np.ndarray) -> np.ndarray:
    """Log-likelihood of a similarity of two sets of sizes ``n`` and ``m``.

    ``more`` and ``less`` count the registers in which the first set's is larger and smaller; the others are equal.
    The inputs broadcast against each other.
    """
    share = n / (n + m)
    above = -np.log1p(-np.clip(share - (1 - share) * similarity, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)
    below = -np.log1p(-np.clip(1 - share - share * similarity, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)
    return more * np.log(above) + less * np.log(below) + (REGISTERS - more - less) * np.log(np.clip(1 - above - below, 1e-12, 1))


def _likely(similarity: float):
    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grid = np.linspace(0, 1, 101)
        for batch in batches:
            sketches = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(len(batch), -1) for c in ("ra", "rb")]
            x, y = (np.ascontiguousarray(s[:, :2 * REGISTERS]).view(np.uint16) for s in sketches)
            n, m = (batch.column(c).to_numpy().astype(float)[:, None] for c in ("na", "nb"))
            more, less = (x > y).sum(1)[:, None], (x < y).sum(1)[:, None]
            possible = np.minimum(grid, np.minimum(n, m) / np.maximum(n, m))
            best = log_likelihood(more, less, n, m, possible).max(1)
            wanted = log_likelihood(more, less, n, m, np.minimum(n, m) / np.maximum(n, m) * 0 + similarity)[:, 0]
            at_least = np.where(possible >= similarity, log_likelihood(more, less, n, m, possible), -np.inf).max(1)
            differing = np.bitwise_count(sketches[0][:, 2 * REGISTERS:] ^ sketches[1][:, 2 * REGISTERS:]).sum(1, dtype=np.int64)
            good = best - np.maximum(wanted, at_least) <= DOUBT
            good &= differing * (1 + similarity) <= (n + m)[:, 0] * (1 - similarity) + 1e-6
            yield batch.select(["a", "b", "na", "nb"]).filter(pa.array(good))

    return likely


def _links(pairs: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``, ``na``, ``nb``) whose full sets are similar enough."""
    side = lambda x: classes.select(F.col("node").alias(x), F.col("sketch").alias(f"r{x}"))
    likely = (pairs.where(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb")).join(side("a"), "a").join(side("b"), "b")
              .select("a", "b", "na", "nb", "ra", "rb")
              .mapInArrow(_likely(percent / 100), "a bigint, b bigint, na bigint, nb bigint"))
    full = lambda x: sets.select(F.col("node").alias(x), F.col("shingles").alias(f"s{x}"))
    common = F.size(F.array_intersect("sa", "sb"))
    return (likely.join(full("a"), "a").join(full("b"), "b").where(100 * common >= percent * (F.size("sa") + F.size("sb") - common))
            .select("a", "b"))


def _pairs_by_differences(met: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes of different components that may be similar enough, each with a class on its group's fringe.

    ``met`` has a row for each class (``node``) and each centre (``reference``) of its buckets, with the class's
    ``component`` and whether it is on the centre's ``fringe``, that is, not connected with it.

    A class is known by the shingles in which it differs from the centre.  Two similar sets differ from each other in few
    shingles, but one on the fringe differs from the centre in many; so both must differ from the centre in the same way in
    a good part of them.  If each gives its rarest differences, one more than it may have for itself, the two have one of
    these in common.  Most differences belong to one text alone and lead to no pair, however large the group is.
    """
    far = (100 - percent) / (100 + percent)  # similar sets differ in at most this share of their sizes' sum
    at_least = lambda x: F.greatest(F.ceil(x / 2 - 1e-9), F.lit(1))
    references = cut_lineage(sets.join(met.select(F.col("reference").alias("node")).distinct(), "node").dropDuplicates(["node"])
                             .select(F.col("node").alias("reference"), F.col("shingles").alias("central")))
    own = cut_lineage(met.join(sets, "node").withColumn("version", F.xxhash64("shingles")))
    differences = cut_lineage(
        own.join(references, "reference").withColumn("n", F.size("shingles").cast("long"))
        .withColumn("differing", F.concat(F.array_except("shingles", "central"), F.array_except("central", "shingles")))
        .select("reference", "node", "version", "n", "component", "fringe", F.size("central").alias("n_central"),
                F.size("differing").alias("d"), F.explode("differing").alias("shingle")))
    holders = cut_lineage(differences.groupBy("reference", "shingle").agg(F.count("*").alias("holders")).where("holders > 1"))
    own_set = Window.partitionBy("reference", "node", "version")
    ranked = cut_lineage(
        differences.join(holders, ["reference", "shingle"])
        .withColumn("rank", F.col("d") - F.count("*").over(own_set) + F.row_number().over(own_set.orderBy("holders", "shingle")))
        .withColumn("any", F.col("d") - at_least(F.col("d") - far * (F.col("n") + F.col("n_central"))) + 1)
        .withColumn("with_fringe", F.col("d") - at_least(F.col("d") + far * (F.col("n_central") - F.col("n"))) + 1)
        .where((F.col("rank") <= F.col("with_fringe")) | ((F.col("fringe") == 1) & (F.col("rank") <= F.col("any")))))
    side = lambda x: [F.col(c).alias(f"{c}_{x}") for c in ("node", "n", "component", "rank", "d")]
    common = at_least(F.col("d_a") + F.col("d_b") - far * (F.col("n_a") + F.col("n_b")))
    return (ranked.where("fringe = 1").select("reference", "shingle", *side("a"))
            .join(ranked.where("rank <= with_fringe").select("reference", "shingle", *side("b")), ["reference", "shingle"])
            .where((F.col("component_a") != F.col("component_b")) & (F.col("rank_a") <= F.col("d_a") - common + 1)
                   & (F.col("rank_b") <= F.col("d_b") - common + 1))
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b"), F.col("n_a").alias("na"), F.col("n_b").alias("nb")).distinct())


def near_duplicate_groups(documents: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """Groups of documents (``doc_id``, a whole number, and ``text``) linked by a Jaccard similarity of at least ``percent`` %.

    Sets hold the distinct runs of ``shingle_words`` words between white space, with A-Z lower-cased; a shorter text is
    one run.  Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` it
    reaches over any number of links, its own included) and ``kept`` (whether that is its own).  Null, empty and blank
    texts have no shingles and link with nothing.  Rows with one ``doc_id`` are versions of one document and belong to
    one group.  Rows without ``doc_id`` link with nothing, have no ``component_id`` and are kept.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = cut_lineage(documents.mapInArrow(
        _sketch(shingle_words), "doc_id bigint, n_shingles bigint, digest binary, sketch binary, bands array<bigint>"))
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    copies = usable.groupBy("digest").agg(F.min("doc_id").alias("node"))
    # One row per class of equal sets, with the sketch of its first document.
    classes = cut_lineage(usable.join(copies, (usable["doc_id"] == copies["node"]) & (usable["digest"] == copies["digest"]), "left_semi")
                          .select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), "sketch", "bands")
                          .dropDuplicates(["node", "sketch"]))

    members = classes.select("node", "n", F.explode("bands").alias("bucket"))
    # Facts on buckets are written before each join, so that Spark can split the join of a bucket with very many members.
    crowded = cut_lineage(members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"))
    members = cut_lineage(members.join(crowded, "bucket"))
    # The centre of a group lies in its largest buckets.
    weights = members.groupBy("node").agg(F.sum("size").alias("weight"))
    centres = cut_lineage(members.join(weights, "node").groupBy("bucket")
                          .agg(F.max(F.struct("weight", (-F.col("node")).alias("node"), "n")).alias("c"))
                                     .select("bucket", (-F.col("c.node")).alias("b"), F.col("c.n").alias("nb"), "c.weight"))
    pairs = cut_lineage(members.join(centres, "bucket").where("node <> b")
                        .groupBy(F.col("node").alias("a"), "b", F.col("n").alias("na"), "nb").agg(F.max("weight").alias("weight")))
    sets = cut_lineage(documents.withColumnRenamed("doc_id", "node").join(weights.select("node"), "node", "left_semi")
                       .select("node", "text").mapInArrow(_sets(shingle_words), "node bigint, shingles array<bigint>"))
    # A class first meets the greatest centre of its buckets, and then those of other groups than its own.
    nearest = pairs.groupBy("a", "na").agg(F.max(F.struct("weight", "b", "nb")).alias("p")).select("a", "p.b", "na", "p.nb")
    groups = components(_links(nearest, classes, sets, percent))
    group_of = lambda x: groups.select(F.col("node").alias(x), F.col("component").alias(f"c{x}"))
    others = (pairs.join(group_of("a"), "a", "left").join(group_of("b"), "b", "left")
              .where(F.coalesce("ca", "a") != F.coalesce("cb", "b")).select("a", "b", "na", "nb"))
    groups = joined_components(groups, _links(others, classes, sets, percent))

    # Buckets with a class that is not connected with the centre may hold pairs that were not compared yet.
    central = cut_lineage(centres.select("bucket", F.col("b").alias("reference")).join(groups.withColumnRenamed("node", "reference"), "reference", "left")
                          .select("bucket", "reference", F.coalesce("component", "reference").alias("main")))
    members = cut_lineage(members.where("size > 2").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
                          .join(central, "bucket").select("bucket", "node", "component", "reference", (F.col("component") != F.col("main")).cast("int").alias("fringe")))
    mixed = cut_lineage(members.where("fringe = 1").select("bucket").distinct())
    met = cut_lineage(members.join(mixed, "bucket").where("node <> reference").select("node", "component", "reference", "fringe").distinct())
    groups = joined_components(groups, _links(_pairs_by_differences(met, sets, percent), classes, sets, percent))

    first = copies.withColumnRenamed("digest", "same_set")
    # Versions of one document may lie in several classes; a document takes the smallest component of them.
    of_class = first.join(groups, "node", "left").select("same_set", F.coalesce("component", "node").alias("component_id"))
    found = sketches.join(of_class, (F.col("digest") == F.col("same_set")) & F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates, with all columns: the one with the smallest ``doc_id``.

    Every row with that ``doc_id`` stays, and so do rows without ``doc_id`` and texts without words.
    """
    gone = near_duplicate_groups(documents, percent).where("not kept").select(F.col("doc_id").alias("gone_id")).distinct()
    return documents.join(gone, documents["doc_id"] == gone["gone_id"], "left_anti")
