"""Deduplication operators against plain versions that compare everything with everything."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from quayside.llm.components import connected_components
from quayside.llm.line_dedup import PART_WORDS, remove_repeated_lines
from quayside.llm.near_duplicates import _unsettled, near_duplicates
from quayside.llm.repeated_passages import WINDOW, remove_repeated_passages
from quayside.workspace import Workspace

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def _groups(nodes, links):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {i: _shingles(text) for i, text in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    least = _groups(sets, links)
    found = {r["doc_id"]: tuple(r)[1:] for r in near_duplicates(docs).collect()}
    assert len(links) > 4
    assert found == {i: (len(s), least[i], least[i] == i) for i, s in sets.items()}


def test_repeated_rows_and_null_ids_are_grouped(spark):
    text = "a b c d e f g h"
    made = spark.createDataFrame([(5, text), (5, text), (None, text), (None, "other words"), (7, None)], "doc_id long, text string")
    found = sorted((tuple(r) for r in near_duplicates(made).collect()), key=str)
    assert found == sorted([(5, 4, 5, True), (5, 4, 5, True), (None, 4, 5, False), (None, 1, None, True), (7, 0, 7, True)], key=str)


@pytest.mark.parametrize("percent", [75, 90])
def test_last_comparison_misses_no_link_of_a_hub(spark, percent):
    """Invented sets around a hub: many just below the threshold, some that share their edits, shorter and longer ones."""
    rng = random.Random(percent)
    hub = list(range(120))
    sets = {0: set(hub)}
    for node in range(1, 240):
        family = random.Random(node % 12)
        dropped = family.sample(hub, family.randint(10, 40)) + rng.sample(hub, rng.randint(0, 12))
        added = [1000 * (node % 12 + 1) + i for i in range(family.randint(0, 40))] + rng.sample(range(10**6, 10**6 + 400), rng.randint(0, 14))
        sets[node] = set(hub).difference(dropped).union(added)

    def linked(a, b):
        return 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])

    component = {n: 0 if linked(0, n) else n for n in sets}
    members = spark.createDataFrame([(n, 0, c) for n, c in component.items()], "node long, hub long, component long")
    held = spark.createDataFrame([(n, sorted(x)) for n, x in sets.items()], "node long, shingles array<long>")
    found = {tuple(sorted(r)) for r in _unsettled(members, held, percent, Workspace(spark, "test-unsettled")).collect()}
    apart = [(a, b) for a, b in combinations(sets, 2) if component[a] != component[b]]
    links = {(a, b) for a, b in apart if linked(a, b)}
    assert len(links) > 20
    assert links <= found
    assert len(found) < len(apart) / 3


def test_similarities_that_the_bands_would_miss_are_refused(no_docs):
    with pytest.raises(ValueError, match="at least 0.75"):
        near_duplicates(no_docs, similarity=0.5)


def test_components_of_chain_star_and_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (301, 300), (300, 301)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Workspace(spark, "test-components")).collect()
    least = _groups({n for link in links for n in link}, links)
    assert {r["node"]: r["component"] for r in found} == {n: c for n, c in least.items() if n != c}


def test_repeated_passages_match_window_counts(docs, rows):
    words = {i: WORD.findall(text or "") for i, text in rows}
    seen = Counter(tuple(w[k : k + WINDOW]) for w in words.values() for k in range(len(w) - WINDOW + 1))
    expected = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - WINDOW + 1):
            if seen[tuple(own[k : k + WINDOW])] > 1:
                gone |= set(range(k, k + WINDOW))
        expected[i] = (len(own), len(gone), [w for k, w in enumerate(own) if k not in gone])
    found = {r["doc_id"]: r for r in remove_repeated_passages(docs).collect()}
    assert sum(removed > 0 for _, removed, _ in expected.values()) > 8
    assert {i: (r["n_words"], r["n_removed"], WORD.findall(r["text"] or "")) for i, r in found.items()} == expected
    assert all(sum(s["length"] for s in r["spans"]) == r["n_removed"] and r["row"] == "r" for r in found.values())


def _alike(a, b):
    """One word inserted, taken out or replaced at most."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + 1 :] == b[same + 1 :] or a[same + 1 :] == b[same:] or a[same:] == b[same + 1 :]


def test_repeated_lines_match_comparison_with_all_earlier_lines(docs, rows):
    earlier, expected = defaultdict(list), {}
    for i, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            words = WORD.findall(line)
            # Lines of eight words that are one word apart share their first three or their last three.
            keys = [("all", *words), ("first", *words[:3]), ("last", *words[-3:])]
            near = [e for k in keys for e in earlier[k]]
            if not words or not any(words == e or (max(len(words), len(e)) >= 8 and _alike(words, e)) for e in near):
                kept.append(line)
            if words:
                for k in keys:
                    earlier[k].append(words)
        expected[i] = None if text is None else "\n".join(kept)
    found = {r["doc_id"]: r["text"] for r in remove_repeated_lines(docs).collect()}
    assert sum(text != expected[i] for i, text in rows) > 8
    assert found == expected


def test_very_long_lines_are_compared_too(spark):
    # Invented lines around and far beyond the number of words that are hashed at once.
    texts = []
    for n in (PART_WORDS - 1, PART_WORDS, PART_WORDS + 1, 20_000):
        line = [f"w{n}x{i}" for i in range(n)]
        texts += [line, [*line[:200], "other", *line[201:]], line[:-1], [line[1], line[0], *line[2:]]]
    made = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"]: r["n_removed"] for r in remove_repeated_lines(made).collect()} == {i: int(i % 4 in (1, 2)) for i in range(16)}


@pytest.mark.parametrize("operator", [near_duplicates, remove_repeated_passages, remove_repeated_lines])
def test_empty_tables_give_no_rows(no_docs, operator):
    assert operator(no_docs).collect() == []
