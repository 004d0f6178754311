"""Near-duplicate documents: MinHash signatures, banding, verification and components.

Two documents are linked if their sets of word shingles overlap by at least
``SIMILARITY`` (Jaccard).  Texts with equal sets form one node, so that copies
cost one row each and are never paired.  Nodes that agree in one band of their
signature are candidates.  In each bucket the members are paired with one hub
at first, the one with the most candidates of its own, which joins nearly all of
a large group.  Members of one hub that are still in different components are
then compared wherever a link is possible, so no link within a bucket is missed.
What is possible follows from how each member differs from the hub.  Every link
is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.components import connected_components
from quayside.llm.words import mix, powers, words
from quayside.workspace import Workspace

SHINGLE_WORDS = 5
SIMILARITY = 0.75
# 25 bands of 4 minima: a pair at the threshold shares a bucket with probability 0.9999.
BANDS, BAND_ROWS = 25, 4
# Pairs whose signatures agree in fewer places than this are 4.6 standard deviations below the threshold.
SIGNATURE_SIMILARITY = 0.55
# Rounds in which a bucket's members are compared with one of them: first its hub, which most buckets of a group
# have in common, then one drawn for each bucket.
HUB_ROUNDS = 2
# Levels of difference from the hub, each this part of its size, that the last comparison tells apart.
LEVELS = 32
# Shingles hashed at once, which bounds the memory of a very long text.
_BLOCK = 8192

_FACTORS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_TERMS = mix(np.arange(1001, BANDS * BAND_ROWS + 1001, dtype=np.uint64))
_BAND_SEEDS = mix(np.arange(2001, BANDS + 2001, dtype=np.uint64))


def _shingle_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    for part in words(column, lower=True):
        grams, _ = part.grams(n)
        for begin, end in zip(part.bounds[:-1], part.bounds[1:]):
            if end - begin >= n:
                yield np.unique(grams[begin : end - n + 1])
            else:
                few = part.hashes[begin:end]
                yield mix(np.sum(few * powers(0x2545F4914F6CDD1D, len(few)), dtype=np.uint64, keepdims=True))[: len(few)]


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash function over a set."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), _BLOCK):
        hashed = np.multiply.outer(_FACTORS, shingles[at : at + _BLOCK])
        hashed += _TERMS[:, None]
        np.minimum(least, hashed.min(axis=1), out=least)
    return least >> np.uint64(32)


def _sign(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, bands, sketches = [], [], [], []
            rows = batch["row"].to_numpy(zero_copy_only=False).view(np.uint64)
            for row, found in zip(rows, _shingle_sets(batch["text"], n)):
                sizes.append(len(found))
                if not len(found):
                    nodes.append(row)
                    bands.append(None)
                    sketches.append(None)
                    continue
                nodes.append(np.sum(mix(found), dtype=np.uint64))
                least = _minima(found)
                band = least.reshape(BANDS, BAND_ROWS) * powers(0x2545F4914F6CDD1D, BAND_ROWS)
                bands.append(mix(band.sum(axis=1, dtype=np.uint64) ^ _BAND_SEEDS).view(np.int64))
                sketches.append(least.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"], batch["row"], pa.array(mix(np.array(nodes, np.uint64)).view(np.int64)),
                    pa.array(sizes, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary()),
                ],
                names=["id", "row", "node", "n_shingles", "bands", "sketch"],
            )

    return run


def _similar_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose signatures agree often enough; a byte of each minimum is compared."""
    width = BANDS * BAND_ROWS
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, width) for c in ("sa", "sb"))
        agree = (left == right).mean(axis=1)
        yield batch.select(["a", "b"]).filter(pa.array(agree >= SIGNATURE_SIMILARITY))


def _sets_of(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([s.view(np.int64) for s in _shingle_sets(batch["text"], n)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["node"], found], names=["node", "shingles"])

    return run


def _linked(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["la"], batch["lb"]):
                a, b = left.values.to_numpy(), right.values.to_numpy()
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _with_both(pairs: DataFrame, values: DataFrame, column: str, names: tuple[str, str]) -> DataFrame:
    """Attach ``column`` of ``values(node, ...)`` for both ends of each pair."""
    for end, name in zip(("a", "b"), names):
        pairs = pairs.join(values.select(F.col("node").alias(end), F.col(column).alias(name)), end)
    return pairs


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles that only one of a node and its hub has."""
    for batch in batches:
        sets = zip(batch["la"], batch["lb"])
        found = [np.setxor1d(a.values.to_numpy(), b.values.to_numpy(), assume_unique=True) for a, b in sets]
        sizes = [batch[c].value_lengths().cast(pa.int64()) for c in ("la", "lb")]
        yield pa.RecordBatch.from_arrays(
            [batch["a"], batch["b"], batch["component"], batch["main"], *sizes, pa.array(found, pa.list_(pa.int64()))],
            names=["node", "hub", "component", "main", "size", "hub_size", "difference"],
        )


def _unsettled(members: DataFrame, sets: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Pairs ``(other, node)`` with one hub that lie in different components and may still be similar.

    Two sets differ in the shingles in which exactly one of them differs from
    the hub.  So two members that each differ much from it are similar only if
    they do so in the same shingles.  ``excess`` is what a member's difference
    adds beyond the one allowed; both together say how many shingles the two
    differences must share.  With the shingles in one order, rare ones first,
    two lists that share so many have one in common near their beginnings, and
    members meet only there.  How far a beginning goes depends on the partner's
    excess, so each member has one for each level of it.  A shingle in which no
    other component differs counts for nothing.  Many texts just below the
    threshold thus hardly ever meet.
    """
    main = F.max(F.when(F.col("node") == F.col("hub"), F.col("component"))).alias("main")
    members = work.save(members.select("node", "hub", "component").distinct(), "members")
    mixed = members.groupBy("hub").agg(main, F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    ends = members.join(mixed.select("hub", "main"), "hub").select(F.col("node").alias("a"), F.col("hub").alias("b"), "component", "main")
    kinds = "node long, hub long, component long, main long, size long, hub_size long, difference array<long>"
    held = work.save(_with_both(ends, sets, "shingles", ("la", "lb")).mapInArrow(_differences, kinds), "differences")

    each = held.select("node", "hub", "component", F.explode("difference").alias("shingle"))
    common = each.groupBy("hub", "shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
    ordered = F.sort_array(F.collect_list(F.struct("n", "shingle")))["shingle"].alias("shared")
    shared = each.join(common.where("low < high").drop("low", "high"), ["hub", "shingle"]).groupBy("node", "hub").agg(ordered)

    # Sizes are scaled so that all stays whole: a difference of (100 - percent) / (100 + percent) of both sizes is allowed.
    both, spare = 2 * (100 + percent), 100 - percent
    excess = (100 + percent) * F.size("difference") - spare * F.col("size")
    bounds = held.withColumn("excess", excess).drop("difference").join(shared, ["node", "hub"])
    bounds = bounds.withColumn("reach", both * F.size("shared") - F.col("excess")).withColumn("level", F.expr(f"{both} * greatest(1, hub_size div {LEVELS})"))
    bounds = work.save(bounds.withColumn("outside", F.expr("component <> main")), "bounds")
    least = bounds.groupBy("hub").agg(F.min("excess").alias("least"), F.min(F.when(F.col("outside"), F.col("excess"))).alias("least_outside"))
    # A similar partner is at most 100 / percent times as large, and its difference from the hub not much smaller.
    low = F.greatest(F.when(F.col("outside"), F.col("least")).otherwise(F.col("least_outside")), F.expr(f"excess - {2 * spare} * (100 * size div {percent} + 1)"))
    met = bounds.join(least, "hub").withColumn("low", low).where("low <= reach")
    met = met.withColumn("partner", F.explode(F.expr("sequence(floor(low / level), floor(reach / level))")))
    needed = F.expr(f"greatest(1, ceil((excess + greatest(partner * level, low)) / {both}))")
    met = met.withColumn("begins", (F.size("shared") - needed + 1).cast("int")).where("begins > 0")
    met = met.withColumn("own", F.expr("floor(excess / level)")).withColumn("shingle", F.explode(F.expr("slice(shared, 1, begins)")))
    met = work.save(met.select("hub", "shingle", "own", "partner", "node", "component", "outside", "excess", "reach"), "meetings")

    others = met.where("outside").select("hub", "shingle", F.col("own").alias("partner"), F.col("partner").alias("own"), *(F.col(c).alias(f"other_{c}") for c in ("node", "component", "excess", "reach")))
    apart = "component <> other_component AND (NOT outside OR other_node < node)"
    pairs = others.join(met, ["hub", "shingle", "own", "partner"]).where(f"{apart} AND excess <= other_reach AND other_excess <= reach")
    return pairs.select(F.col("other_node").alias("other"), "node")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    A-Z is folded to lower case; a text of fewer words than a shingle is one
    shingle.  ``component_id`` is the smallest id that can be reached over
    links, the row's own included; ``kept`` marks the row that stays of each
    component.  An empty or null text is linked with nothing and stays.  Rows
    that repeat an id with the same text are one document and get equal
    results; a row without an id stays only if its whole component has none.
    ``similarity`` counts in whole percent.  Below ``SIMILARITY`` it is refused,
    as the bands and the signature filter would lose pairs there.
    """
    if similarity < SIMILARITY:
        raise ValueError(f"similarity must be at least {SIMILARITY}, not {similarity}")
    work = Workspace(docs.sparkSession, "near-duplicates")
    texts = docs.select(
        F.col(id_column).alias("id"), F.xxhash64(id_column, text_column).alias("row"), F.col(text_column).alias("text")
    )
    kind = texts.schema["id"].dataType.simpleString()
    signed = work.save(
        texts.mapInArrow(
            _sign(shingle_words), f"id {kind}, row long, node long, n_shingles long, bands array<long>, sketch binary"
        ),
        "signatures",
    )
    nodes = work.save(
        signed.groupBy("node").agg(
            F.min("id").alias("id"), F.min("row").alias("row"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")
        ),
        "nodes",
    )
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    crowded = buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    buckets = work.save(buckets.join(crowded, "bucket"), "crowded-buckets")
    # A text in the middle of a group shares buckets with more of it than one at its edge.
    central = buckets.groupBy("node").agg(F.sum("members").alias("near"))
    hubs = buckets.join(central, "node").groupBy("bucket").agg(F.max_by("node", F.struct("near", "node")).alias("hub"))
    buckets = work.save(buckets.drop("members").join(hubs, "bucket"), "buckets")
    wanted = nodes.join(buckets.select("node").distinct(), "node").select("node", "row")
    sets = work.save(
        texts.join(wanted, "row").select("node", "text").mapInArrow(_sets_of(shingle_words), "node long, shingles array<long>")
        .groupBy("node").agg(F.first("shingles").alias("shingles")),
        "sets",
    )
    percent = round(100 * similarity)

    links = tested = found = None
    for turn in range(HUB_ROUNDS + 1):
        members = buckets.withColumn("component", F.col("node"))
        if found is not None:
            members = buckets.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
        if turn == 0:
            pairs = buckets.where("node <> hub").select(F.col("hub").alias("other"), "node")
        elif turn < HUB_ROUNDS:
            drawn = F.max_by(F.struct("node", "component"), F.xxhash64("node", "bucket", F.lit(turn))).alias("drawn")
            pairs = members.join(members.groupBy("bucket").agg(drawn), "bucket").where("component <> drawn.component")
            pairs = pairs.select(F.col("drawn.node").alias("other"), "node")
        else:
            pairs = _unsettled(members, sets, percent, work)
        pairs = pairs.select(F.least("other", "node").alias("a"), F.greatest("other", "node").alias("b")).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        likely = _with_both(pairs, nodes, "sketch", ("sa", "sb")).mapInArrow(_similar_sketches, "a long, b long")
        likely = work.save(likely, "pairs")
        both = _with_both(likely, sets, "shingles", ("la", "lb"))
        new = work.save(both.mapInArrow(_linked(percent), "a long, b long"), "links")
        tested = likely if tested is None else tested.union(likely)
        links = new if links is None else links.union(new)
        found = connected_components(links, work)
    work.discard("crowded-buckets", "buckets", "sets", "members", "differences", "bounds", "meetings", "pairs", "links")

    placed = nodes.join(found, "node", "left").select("node", "id", F.coalesce("component", "node").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    labels = placed.join(smallest, "component").select("node", "component_id")
    return signed.join(labels, "node").select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )
