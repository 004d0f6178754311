"""Order MinHash fingerprints of texts: sketches that a change of word order changes too.

A text's elements are its runs of ``WORDS`` words, each with the number of its
occurrence in the text, and are ordered by the hash of both.  By this hash they
fall into ``BINS`` bins.  Each bin keeps its ``KEPT`` smallest elements in
the order in which the text has them, and the hash of
that tuple is the bin's part of the fingerprint.  Everything runs as
DataFrame functions; an element is one number, its hash above its place, so
that sorting numbers does the grouping and the selection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 3
BIN_BITS = 6
BINS = 1 << BIN_BITS
KEPT = 2
# Bits of an element that hold its place; the others hold its hash.
PLACE_BITS = 24
_PLACES = (1 << PLACE_BITS) - 1


def _hash(element: Column) -> Column:
    return F.shiftright(element, PLACE_BITS)


def _element(hashed: Column, place: Column) -> Column:
    return F.shiftleft(F.shiftright(hashed, PLACE_BITS), PLACE_BITS).bitwiseOR(place.cast("long").bitwiseAND(F.lit(_PLACES)))


def _with_numbers(docs: DataFrame, found: str, again: str) -> DataFrame:
    """``docs`` with the number of its occurrence hashed into each repeated element of the sorted array ``found``.

    A run's first element keeps its hash.  The later ones, set apart as
    ``again``, lie side by side, so each one's number is its distance from
    where its run begins there.
    """

    def repeats(array: str, x: Column, i: Column) -> Column:
        return (i > 0) & (_hash(x) == _hash(F.get(array, i - 1)))

    opens = f"{again}_opens"
    docs = docs.withColumn(again, F.filter(found, lambda x, i: repeats(found, x, i)))
    docs = docs.withColumn(opens, F.array_compact(F.transform(again, lambda x, i: F.when(~repeats(again, x, i), i))))

    def numbered(start: Column, run: Column) -> Column:
        size = F.coalesce(F.get(opens, run + 1), F.size(again)) - start
        return F.transform(F.slice(again, start + 1, size), lambda x, i: _element(F.xxhash64(_hash(x), i), x))

    others = F.filter(found, lambda x, i: ~repeats(found, x, i))
    merged = F.sort_array(F.concat(others, F.flatten(F.transform(opens, numbered))))
    return docs.withColumn(found, F.when(F.size(again) > 0, merged).otherwise(F.col(found))).drop(again, opens)


def with_fingerprint(docs: DataFrame, text_column: str, name: str) -> DataFrame:
    """``docs`` with a column ``name``: an array with the bin and tuple hash of each bin that is not empty.

    Equal texts have equal fingerprints.  A text of fewer words is one
    element; a null or empty text has an empty fingerprint.
    """
    words, found = f"__{name}_words", f"__{name}_found"
    plain = F.translate(text_column, "\t\n\x0b\f\r", "     ")
    docs = docs.withColumn(words, F.when(F.length(text_column) > 0, F.split(plain, " ")).otherwise(F.array().cast("array<string>")))
    count = F.greatest(F.size(words) - WORDS + 1, F.least(F.size(words), F.lit(1)))
    elements = F.transform(
        F.slice(words, F.lit(1), count), lambda word, i: _element(F.xxhash64(word, *(F.get(words, i + k) for k in range(1, WORDS))), i)
    )
    docs = _with_numbers(docs.withColumn(found, F.sort_array(elements)).drop(words), found, f"__{name}_again")

    def bin_of(element: Column) -> Column:
        return F.shiftright(element, 64 - BIN_BITS)

    least = F.filter(found, lambda x, i: (i < KEPT) | (bin_of(x) != bin_of(F.get(found, i - KEPT))))
    # From hash above place to place above hash, within the bin.
    rest = 64 - BIN_BITS - PLACE_BITS
    low = (1 << rest) - 1
    docs = docs.withColumn(
        found,
        F.sort_array(
            F.transform(
                least,
                lambda x: F.shiftleft(bin_of(x), 64 - BIN_BITS)
                .bitwiseOR(F.shiftleft(x.bitwiseAND(F.lit(_PLACES)), rest))
                .bitwiseOR(_hash(x).bitwiseAND(F.lit(low))),
            )
        ),
    )

    def part(x: Column, i: Column) -> Column:
        others = (F.get(found, i + k) for k in range(1, KEPT))
        same = [F.when(bin_of(o) == bin_of(x), o.bitwiseAND(F.lit(low))) for o in others]
        tuple_hash = F.xxhash64(x.bitwiseAND(F.lit(low)), *same).bitwiseAND(F.lit(0xFFFFFF))
        return F.struct(((i == 0) | (bin_of(x) != bin_of(F.get(found, i - 1)))).alias("first"), (F.shiftleft((bin_of(x) + BINS // 2 + BINS).cast("long"), 24).bitwiseOR(tuple_hash)).alias("value"))

    parts = F.filter(F.transform(found, part), lambda p: p["first"])
    return docs.withColumn(name, F.transform(parts, lambda p: p["value"].cast("int"))).drop(found)


def fingerprint_text(fingerprint: str) -> Column:
    """A fingerprint as eight hexadecimal digits for each bin."""
    return F.lower(F.array_join(F.transform(fingerprint, F.hex), ""))


def likeness(a: str, b: str) -> Column:
    """Share of bins in which two fingerprints agree, from 0 to 1; two empty ones are alike."""
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(F.col(a), F.col(b))) / most)
