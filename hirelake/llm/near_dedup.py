"""Near-duplicate documents by MinHash banding, exact checks and connected components.

Texts with equal shingle sets are first reduced to one of them. Bands of minima
then put texts that may be similar into common buckets, and full sets decide in two
steps:

* Each text is compared once, with the smallest document of the bucket it shares
  most bands with. In a large group of copies this joins nearly all of them.
* Only buckets whose texts are not all joined yet need more. In each component of
  these, the texts outside the largest joined group are compared with all, in blocks.

Only a spanning forest of the confirmed links leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.components import connected_components
from hirelake.llm.membership import probable_members
from hirelake.llm.shingles import mixed, shingle_set
from hirelake.llm.storage import for_python, stored

ROWS = 6
SKETCH_WORDS = 32


def bands_for(percent: int) -> int:
    """So many bands that a pair just similar enough shares none once in 500,000 times."""
    return ceil(log(500_000) / -log(1 - (percent / 100) ** ROWS))


def _hash_family(n: int) -> tuple[np.ndarray, np.ndarray]:
    drawn = mixed(np.arange(1, 2 * n + 1, dtype=np.uint64)).astype(np.uint32)
    return drawn[:n] | np.uint32(1), drawn[n:]


def band_values(shingles: np.ndarray, bands: int, rows: int = ROWS) -> np.ndarray:
    """One value per band from ``rows`` minima of universal hash functions each."""
    factors, offsets = _hash_family(bands * rows)
    minima = np.full(bands * rows, np.uint32(2**32 - 1))
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(values), 1024):
        block = values[i : i + 1024]
        np.minimum(minima, (factors[:, None] * block + offsets[:, None]).min(axis=1), out=minima)
    out = np.arange(1, bands + 1, dtype=np.uint64)
    for column in minima.reshape(bands, rows).T:
        out = mixed(out * np.uint64(31) + column)
    return out.view(np.int64)


def _signatures(words: int, n_bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, bands = [], [], []
            for text in batch.column("text").to_pylist():
                shingles = shingle_set(text or b"", words)
                sizes.append(len(shingles))
                both = [np.add.reduce(mixed(shingles ^ np.uint64(k))) for k in (1, 2)]
                sets.append(np.array(both, np.uint64).tobytes())
                bands.append(band_values(shingles, n_bands) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "n_shingles", "set_digest", "bands"],
            )

    return run


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """A parity bit per slot; two sketches differ in no more bits than the sets in members."""
    slots = np.bincount((shingles % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS)
    return np.packbits((slots & 1).astype(np.uint8)).view(np.uint64)


def similar_forest(left: list, right: list, percent: int) -> list[tuple[int, int]]:
    """Links that join all pairs of similarity ``percent`` or more, without those that close a circle.

    Rows are (id, label, rank, shingle set). Each row of ``left`` is compared with the
    rows of ``right`` that have a higher rank. Rows with equal labels are joined already.
    Sizes and sketches rule out pairs by exact bounds, and the full sets decide on the others.
    """
    ids, labels, ranks, sets = zip(*left, *right, strict=True)
    sizes = np.array([len(s) for s in sets], np.int64)
    sketches = np.stack([_sketch(s) for s in sets])
    ranks = np.array(ranks, np.int64)
    group = np.unique(np.array(labels, np.int64), return_inverse=True)[1]
    links, first = [], len(left)
    for i in range(first):
        total = sizes[i] + sizes[first:]
        small = np.minimum(sizes[i], sizes[first:])
        fits = (group[first:] != group[i]) & (ranks[first:] > ranks[i]) & (100 * small >= percent * (total - small))
        others, total = np.flatnonzero(fits) + first, total[fits]
        differ = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        # With d members in one set only, the similarity is (total - d) / (total + d).
        for j in others[(100 + percent) * differ <= (100 - percent) * total]:
            if group[j] == group[i]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                links.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    return links


def _compare_blocks(percent: int, words: int):
    """Check each pair of blocks, whose rows arrive together: side 0, then side 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sides = None, ([], [])

        def links() -> pa.RecordBatch:
            found = similar_forest(*sides, percent) if all(sides) else []
            return pa.RecordBatch.from_pydict(
                {"u": pa.array([a for a, _ in found], pa.int64()), "v": pa.array([b for _, b in found], pa.int64())}
            )

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("component", "block_a", "block_b", "side", "id", "label", "rank", "text")]
            for component, a, b, side, doc, label, rank, text in zip(*columns, strict=True):
                if (component, a, b) != key:
                    yield links()
                    key, sides = (component, a, b), ([], [])
                shingles = shingle_set(text or b"", words)
                if len(shingles):
                    sides[side].append((doc, label, rank, shingles))
        yield links()

    return run


def _confirmed(candidates: DataFrame, roles: DataFrame, percent: int, words: int, block_bytes: int, block_rows: int) -> DataFrame:
    """The confirmed links between the texts on the left and on the right of each component.

    ``roles`` has ``id``, ``component``, ``label``, ``rank``, ``on_left`` and ``on_right``. Both sides are cut
    into blocks, and each task compares one of the left with one of the right.
    """

    def blocks(side: str):
        size = F.greatest(F.ceil(F.sum(F.when(F.col(side), F.col("size"))) / block_bytes), F.ceil(F.count_if(side) / block_rows), F.lit(1))
        return size.cast("int")

    sizes = candidates.select("id", "size").join(roles, "id").groupBy("component")
    sizes = sizes.agg(blocks("on_left").alias("lefts"), blocks("on_right").alias("rights"))

    def own(count: str):
        return F.pmod(F.xxhash64("id"), F.col(count)).cast("int").alias(count)

    def place(a, b, side: int):
        return F.struct(a.alias("block_a"), b.alias("block_b"), F.lit(side).alias("side"))

    left = F.transform(F.sequence(F.lit(0), F.col("rights") - 1), lambda b: place(own("lefts"), b, 0))
    right = F.transform(F.sequence(F.lit(0), F.col("lefts") - 1), lambda a: place(a, own("rights"), 1))
    places = F.concat(F.when(F.col("on_left"), left).otherwise(F.array()), F.when(F.col("on_right"), right).otherwise(F.array()))
    placed = candidates.join(roles.join(sizes, "component"), "id").withColumn("place", F.explode(places))
    keys = ["component", "block_a", "block_b"]
    pairs = placed.select("component", "place.*", "id", "label", "rank", "text").repartition(*keys).sortWithinPartitions(*keys, "side")
    return pairs.mapInArrow(_compare_blocks(percent, words), "u long, v long")


def _around_hubs(shared: DataFrame) -> DataFrame:
    """Roles that compare each text once: with the hub that it shares most bands with."""
    hub = shared.where("id != hub").groupBy("id", "hub").agg(F.count("*").alias("n"))
    nearest = stored(hub.groupBy("id").agg(F.max(F.struct("n", "hub")).alias("most")).select("id", "most.hub"), "nearest-hubs")
    members = nearest.selectExpr("id", "hub AS component", "id AS label", "1L AS rank", "false AS on_left", "true AS on_right")
    hubs = nearest.select("hub").distinct()
    return stored(
        members.unionByName(hubs.selectExpr("hub AS id", "hub AS component", "hub AS label", "0L AS rank", "true AS on_left", "false AS on_right")),
        "roles-around-hubs",
    )


def _between_groups(shared: DataFrame, joined: DataFrame) -> DataFrame:
    """Roles that compare the texts of bands whose texts are not all ``joined`` yet.

    In each component of such bands, the largest joined group stands on the right only,
    as its texts need no comparison with each other.
    """
    labelled = shared.join(joined.withColumnRenamed("node", "id"), "id", "left").withColumn("label", F.coalesce("component", "id"))
    labelled = stored(labelled.select("id", "band", "hub", "label"), "labelled-bands", instead_of=shared)
    parted = labelled.groupBy("band").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least != most")
    rest = stored(labelled.join(parted, "band", "left_semi").select("id", "hub", "label").distinct(), "parted-bands", instead_of=labelled)
    components = connected_components(rest.select(F.col("id").alias("u"), F.col("hub").alias("v"))).withColumnRenamed("node", "id")
    rest = rest.select("id", "label").distinct().join(components, "id")
    largest = rest.groupBy("component", "label").agg(F.count("*").alias("n")).groupBy("component")
    largest = largest.agg(F.max(F.struct("n", "label")).alias("largest"))
    rank = F.when(F.col("label") == F.col("largest.label"), F.lit(2**63 - 1)).otherwise(F.col("id"))
    rest = rest.join(largest, "component").withColumn("rank", rank).withColumn("on_left", F.col("label") != F.col("largest.label"))
    return stored(rest.withColumn("on_right", F.lit(True)).drop("largest"), "roles-between-groups")


def find_near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 85,
    words: int = 5,
    block_bytes: int = 32 << 20,
    block_rows: int = 4000,
) -> DataFrame:
    """One row per document with the group of near copies that it belongs to.

    Returns the id, ``n_shingles`` (distinct runs of ``words`` words),
    ``component_id`` (the smallest id reached over links) and ``kept``. Two
    documents are linked if their sets have ``percent`` hundredths of their union
    in common. A null text or one without words has no links. Rows that repeat an
    id count as one node with the links of all of them. A row without an id is in
    the group of the rows with an equal set, and alone if none of them has an id.
    Ids must be integers; other columns are ignored, and an empty table gives no rows.
    """
    texts = for_python(docs).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = "id long, n_shingles long, set_digest binary, bands array<long>"
    signed = stored(texts.mapInArrow(_signatures(words, bands_for(percent)), schema), "signatures")
    classes = (
        signed.where("n_shingles > 0").groupBy("set_digest")
        .agg(F.min(F.when(F.col("id").isNotNull(), F.struct("id", "bands"))).alias("first"))
        .select("set_digest", "first.id", "first.bands")
    )
    classes = stored(classes, "distinct-sets")
    buckets = classes.select("id", F.explode("bands").alias("band"))
    hubs = buckets.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    shared = stored(buckets.join(hubs, "band").select("id", "band", "hub"), "shared-bands")
    members = stored(shared.select("id").distinct(), "candidate-ids")
    candidates = stored(probable_members(texts, members).join(members, "id").withColumn("size", F.length("text")), "candidates")
    limits = (percent, words, block_bytes, block_rows)
    near_hubs = connected_components(_confirmed(candidates, _around_hubs(shared), *limits))
    others = _confirmed(candidates, _between_groups(shared, near_hubs), *limits)
    joined = connected_components(near_hubs.toDF("u", "v").unionByName(others)).withColumnRenamed("node", "id")
    grouped = stored(classes.select("set_digest", "id").join(joined, "id", "left"), "groups").select(
        "set_digest", F.coalesce("component", "id").alias("component_id")
    )
    return (
        signed.select("id", "n_shingles", "set_digest").join(grouped, "set_digest", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component_id")), "id").alias("component_id"),
        )
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )
