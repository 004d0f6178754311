"""Repeated lines, exact or with one word changed, found by a deletion-neighbourhood join.

Everything runs as DataFrame functions.  A line's neighbourhood holds, for each
word position, the line with a gap there: either one of its words taken out or
a gap opened between two.  Two lines differ by at most one inserted, deleted or
replaced word exactly if they share such a variant.  All lines that share one
are alike, so each variant only needs its earliest line: the others are paired
with that one, however many they are.

Variants are made only for lines that share their first or last half with
another line, which every pair of such lines does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.workspace import Workspace

# Shorter lines are removed only if they are equal: one word is too much of them.
MIN_WORDS = 8
# Words whose running hashes are put together at once.
PART_WORDS = 256


def _lines(docs: DataFrame) -> DataFrame:
    """A row for each line with a word, its words parted by single spaces."""
    plain = F.regexp_replace(F.translate("text", "\t\x0b\f\r", "    "), " {2,}", " ")
    plain = F.trim(F.regexp_replace(plain, " ?\n ?", "\n"))
    return docs.select("row", "id", F.posexplode(F.split(plain, "\n")).alias("line_no", "line")).where("line <> ''")


def _halves(line: str) -> Column:
    """Hashes of the first and last half; of both lengths that a line one word longer or shorter may have."""
    n = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    keys = []
    for half in (F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")):
        keys.append(F.xxhash64(F.lit("first"), F.call_function("substring_index", line, F.lit(" "), half)))
        keys.append(F.xxhash64(F.lit("last"), F.call_function("substring_index", line, F.lit(" "), -half)))
    return F.when(n >= MIN_WORDS - 1, F.array_distinct(F.array(*keys)))


def _running(hashes: Column) -> Column:
    """The first 0, 1, 2 ... hashes, each time combined to one."""
    return F.aggregate(hashes, F.array(F.lit(0).cast("long")), lambda done, x: F.array_append(done, F.element_at(done, -1).bitwiseXOR(x)))


def _running_hashes(words: str, backwards: bool = False) -> Column:
    """Hashes of the first, or last, 0, 1, 2 ... words.

    A word is hashed with its place, so the combined hash tells orders apart.
    Growing an array copies it, so long lines are combined in parts of
    ``PART_WORDS``.  Functions over array elements compute what they refer to
    anew for each element, so they refer to elements and columns alone.
    """
    n = F.size(words)

    def part(first: Column, end: Column) -> Column:
        return _running(F.transform(F.sequence(first, end - 1), lambda j: F.xxhash64(F.element_at(words, -1 - j if backwards else j + 1), j)))

    starts = F.sequence(F.lit(0), F.floor((n - 1) / PART_WORDS).cast("int"))
    parts = F.transform(starts, lambda i: part(i * PART_WORDS, F.least((i + 1) * PART_WORDS, n)))
    before = F.slice(_running(F.transform(parts, lambda p: F.element_at(p, -1))), F.lit(1), F.size(starts))
    moved = F.zip_with(parts, before, lambda p, done: F.transform(F.slice(p, F.lit(2), F.size(p)), lambda x: x.bitwiseXOR(done)))
    return F.when(n <= PART_WORDS, part(F.lit(0), n)).otherwise(F.concat(F.array(F.lit(0).cast("long")), F.flatten(moved)))


def _variants(ahead: str, behind: str) -> Column:
    """Hashes of a line with each word taken out, and with a gap opened at each place.

    ``ahead`` and ``behind`` are the running hashes from the line's start and
    from its end, so that a variant costs the same however long the line is.
    """
    n, after = F.size(ahead) - 1, F.reverse(behind)
    taken = F.zip_with(F.slice(ahead, F.lit(1), n), F.slice(after, F.lit(2), n), lambda a, b: F.xxhash64(a, b))
    return F.concat(taken, F.zip_with(ahead, after, lambda a, b: F.xxhash64(a, b)))


def _one_word_apart(a: str, b: str) -> Column:
    """Whether two word lists differ by one inserted, deleted or replaced word at most."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False)).cast("int")
    size = F.greatest(F.size(a), F.size(b))

    def rest(words: str, skip: int) -> Column:
        return F.slice(words, differs + skip, size)

    return (differs == 0) | (rest(a, 1) == rest(b, 1)) | (rest(a, 1) == rest(b, 0)) | (rest(a, 0) == rest(b, 1))


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``n_lines`` and ``n_removed``, its text without lines that an earlier line repeats.

    Lines are ordered by document id and place; the earliest stays.  A line
    goes if an earlier one has the same words or, from ``MIN_WORDS`` words on,
    differs by one word.  Lines without a word stay.  A null text stays null; a
    text whose every line goes becomes empty.  Rows that repeat an id with the
    same text are one document and keep the same lines.  Columns of ``docs``
    keep their names; ``n_lines`` and ``n_removed`` replace columns so named.
    """
    work = Workspace(docs.sparkSession, "repeated-lines")
    texts = docs.select(F.xxhash64(id_column, text_column).alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    at = F.struct(F.col("id").isNull().alias("late"), "id", "row", "line_no")
    hashed = _lines(texts).select("row", "line_no", at.alias("at"), F.xxhash64("line").alias("line"), _halves("line").alias("halves"))
    lines = work.save(hashed, "lines")
    firsts = lines.groupBy("line").agg(F.min("at").alias("at"))

    halves = lines.select("line", F.explode("halves").alias("half"))
    crowded = halves.groupBy("half").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low < high")
    likely = halves.join(crowded.select("half"), "half").select("line").distinct()
    likely = work.save(likely.join(firsts, "line"), "likely-lines")
    places = likely.select("line", "at", "at.row", "at.line_no")
    held = _lines(texts.join(places.select("row").distinct(), "row", "left_semi")).select("row", "line_no", F.split("line", " ").alias("words"))
    likely = work.save(held.join(places, ["row", "line_no"]).dropDuplicates(["line"]).select("line", "at", "words"), "likely-words")
    work.discard("likely-lines")

    hashes = likely.select(
        "line", _running_hashes("words").alias("ahead"), _running_hashes("words", backwards=True).alias("behind")
    )
    variants = hashes.select("line", F.explode(_variants("ahead", "behind")).alias("variant"))
    # Few variants are shared, so only those are compared by place.
    several = variants.groupBy("variant").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low < high")
    shared = work.save(variants.join(several.select("variant"), "variant"), "shared-variants").join(likely.select("line", "at"), "line")
    earliest = shared.groupBy("variant").agg(F.min(F.struct("at", "line")).alias("first"))
    pairs = shared.join(earliest, "variant").where("line <> first.line").select("line", F.col("first.line").alias("earlier")).distinct()
    pairs = pairs.join(likely.select("line", "words"), "line")
    pairs = pairs.join(likely.select(F.col("line").alias("earlier"), F.col("words").alias("others")), "earlier")
    enough = F.greatest(F.size("words"), F.size("others")) >= MIN_WORDS
    near = pairs.where(enough & _one_word_apart("words", "others")).select("line").distinct().withColumn("near", F.lit(True))

    seen = firsts.join(near, "line", "left").withColumnRenamed("at", "first")
    gone = lines.select("line", "row", "line_no", "at").join(seen, "line").where("near OR at <> first")
    gone = work.save(gone.groupBy("row").agg(F.collect_set("line_no").alias("gone")), "removed-lines")
    work.discard("lines", "likely-words", "shared-variants")

    split = F.split(text_column, "\n")
    kept = F.array_join(F.filter(split, lambda _, i: ~F.array_contains("__gone", i)), "\n")
    joined = docs.withColumn("__row", F.xxhash64(id_column, text_column))
    joined = joined.join(gone.select(F.col("row").alias("__row"), F.col("gone").alias("__gone")), "__row", "left")
    return (
        joined.withColumn("n_lines", F.coalesce(F.size(split), F.lit(0)))
        .withColumn("n_removed", F.coalesce(F.size("__gone"), F.lit(0)))
        .withColumn(text_column, F.when(F.col("__gone").isNull(), F.col(text_column)).otherwise(kept))
        .drop("__row", "__gone")
    )
