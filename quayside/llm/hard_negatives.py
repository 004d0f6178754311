"""Hard negatives of anchor vectors: the likest ones of another label, below each positive.

The search is Fagin's threshold algorithm.  Candidates lie in blocks, each with
one sorted list per dimension.  For an anchor, every list is read from its
large end where the anchor's component is positive and from its small end
where it is negative.  Each candidate met is scored in full, with integers.
What the lists have reached bounds the score of all candidates not met yet, so
reading stops once this threshold is below the last score that is wanted.

Every pair of an anchor group and a candidate block is one task's work.  Blocks
go by a hash of the id, so neither a frequent label nor a frequent vector
makes one larger.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.vectors import all_finite, matrix, widest
from quayside.workspace import Workspace

ROWS_PER_BLOCK = 32768
ANCHORS_PER_GROUP = 32768
# Entries read from each list before the threshold is looked at; four times as far after each look.
FIRST_DEPTH = 32
# Scores below this are exact in a double.
EXACT = 2**53


class SortedLists:
    """Candidates in ascending order of their ids, with a sorted list per dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.ascontiguousarray(np.argsort(vectors, axis=0, kind="stable").T)
        self.ranked = np.take_along_axis(vectors.T, self.order, 1)

    def first(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window of scores, places and scores of the ``k`` best allowed candidates in it, or of all if fewer.

        A window is its least and its greatest score.  Equal scores go by place.
        """
        n = len(self.vectors)
        used = np.flatnonzero(anchor) if anchor.any() else np.arange(1)
        rising, falling = used[anchor[used] < 0], used[anchor[used] >= 0]
        met = np.zeros(n, dtype=bool)
        places, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=self.vectors.dtype)
        best, depth = [(places, scores)] * len(windows), 0
        while depth < n:
            reach = min(max(FIRST_DEPTH, 4 * depth), n)
            fresh = np.zeros(n, dtype=bool)
            fresh[self.order[rising, depth:reach]] = True
            fresh[self.order[falling, n - reach : n - depth]] = True
            fresh &= ~met
            met |= fresh
            places = np.flatnonzero(fresh & allowed)
            scores = self.vectors[places] @ anchor
            best = [_best(*b, places, scores, window, k) for b, window in zip(best, windows)]
            threshold = self.ranked[rising, reach - 1] @ anchor[rising] + self.ranked[falling, n - reach] @ anchor[falling]
            if all(threshold < (b[1][-1] if len(b[1]) == k else least) for b, (least, _) in zip(best, windows)):
                break
            depth = reach
        return best


def _best(places: np.ndarray, scores: np.ndarray, new: np.ndarray, new_scores: np.ndarray, window: tuple[int, int], k: int):
    inside = (new_scores >= window[0]) & (new_scores <= window[1])
    places, scores = np.concatenate([places, new[inside]]), np.concatenate([scores, new_scores[inside]])
    order = np.lexsort((places, -scores))[:k]
    return places[order], scores[order]


def _read(candidates: pa.Table, anchors: pa.Table):
    """Ids, labels and sorted lists of the candidates, and the anchors' vectors."""
    width = max(widest(candidates["vector"], anchors["vector"]), 1)
    vectors, asked = matrix(candidates["vector"], width), matrix(anchors["vector"], width)
    ids, labels = (candidates[c].to_numpy() for c in ("id", "label"))
    order = np.lexsort((*vectors.T[::-1], labels, ids))
    order = order[np.diff(ids[order], prepend=ids[order[:1]] - 1) != 0]
    largest = [int(np.abs(v).max(initial=0)) for v in (vectors, asked)]
    kind = np.float64 if largest[0] * largest[1] * width < EXACT else np.int64
    return ids[order], labels[order], SortedLists(vectors[order].astype(kind)), asked.astype(kind)


def _find_positives(k: int):
    def run(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        rows = []
        if len(candidates) and len(anchors):
            ids, labels, lists, asked = _read(candidates, anchors)
            everything = [(np.iinfo(np.int64).min, np.iinfo(np.int64).max)]
            for anchor, label, vector in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), asked):
                places, scores = lists.first(vector, (labels == label) & (ids != anchor), everything, k)[0]
                rows += [(anchor, int(ids[p]), int(s)) for p, s in zip(places, scores)]
        return _table(rows, ["anchor_id", "positive_id", "positive_score"])

    return run


def _find_negatives(k: int, percent: int):
    def run(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        rows = []
        if len(candidates) and len(anchors):
            ids, labels, lists, asked = _read(candidates, anchors)
            for anchor, label, vector, found in zip(*(anchors[c].to_pylist() for c in ("id", "label")), asked, anchors["positives"].to_pylist()):
                # Below zero, the share of a score is above it, and nothing lies between.
                found = [p for p in found if p["positive_score"] >= 0]
                windows = [(-(-percent * p["positive_score"] // 100), p["positive_score"]) for p in found]
                for positive, (places, scores) in zip(found, lists.first(vector, labels != label, windows, k) if found else []):
                    rows += [(anchor, positive["positive_id"], positive["positive_score"], int(ids[p]), int(s)) for p, s in zip(places, scores)]
        return _table(rows, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return run


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    return pa.table([pa.array(c, pa.int64()) for c in list(zip(*rows)) or [()] * len(names)], names=names)


def hard_negatives(
    vectors: DataFrame, anchors: Column, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
    positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256,
) -> DataFrame:
    """Per anchor and positive, the ``negatives`` likest rows of another label: ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.

    ``anchors`` tells which rows are anchors.  An entry ``x`` counts as
    ``floor(scale * x)``, and a score is the inner product of two rows, which
    must fit a long.  An anchor's positives are its ``positives`` likest other
    rows of the same label.  Negatives score at most as high as the positive
    and at least ``percent`` hundredths of that.  Equal scores go by the
    smaller id.  With fewer rows than asked for, all are returned.

    Rows without id or label, and vectors that are null or hold a null or
    non-finite entry take no part.  A shorter vector is filled up with zeros.
    Of rows with the same id, the one with the smallest label and vector counts.
    """
    rows = vectors.where(all_finite(vector_column)).select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
        F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale)).alias("vector"), anchors.alias("asked"),
    ).where("id IS NOT NULL AND label IS NOT NULL")
    n, n_anchors = rows.agg(F.count("*"), F.count_if("asked")).first()
    blocks = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-n // ROWS_PER_BLOCK))
    groups = max(-(-n_anchors // ANCHORS_PER_GROUP), 1)

    def numbers(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    place = F.xxhash64("id")
    candidates = rows.select("id", "label", "vector", F.pmod(place, F.lit(blocks)).alias("block"), numbers(groups).alias("group"))
    wanted = rows.where("asked").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")

    def search(wanted: DataFrame, find, schema: str) -> DataFrame:
        spread = wanted.select("*", F.pmod(place, F.lit(groups)).alias("group"), numbers(blocks).alias("block"))
        return candidates.groupBy("block", "group").cogroup(spread.groupBy("block", "group")).applyInArrow(find, schema)

    def first(found: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    found = search(wanted, _find_positives(positives), "anchor_id long, positive_id long, positive_score long")
    found = first(found, ["anchor_id"], "positive_score", "positive_id", positives)
    found = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = Workspace(vectors.sparkSession, "hard-negatives").save(wanted.join(found, "id"), "positives")
    near = search(found, _find_negatives(negatives, percent), schema)
    near = first(near, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return near.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
