import random

import pytest

SCHEMA = "doc_id long, text string, row string, n_words string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 4))) for _ in range(n))


def _texts() -> list[str | None]:
    """Invented texts: copies, near copies, shared passages, repeated lines and odd ones."""
    rng = random.Random(7)
    base = [prose(rng, 120) for _ in range(6)]
    passage = prose(rng, 50)
    lines = [prose(rng, 10) for _ in range(5)]
    out = [None, "", " \t\n\x0b ", "one", "One two three", "é" * 9 + "\n" + "ß 日本語 \U0001f600 end", *base, base[0], base[1].upper()]
    for text in base[:4]:
        words = text.split(" ")
        words[60] = "changed"
        out.append("  ".join(words))
        words[10:50] = prose(rng, 40).split(" ")
        out.append("\t".join(words))
    out += [f"{prose(rng, 30)} {passage}{end}{prose(rng, 30)}" for end in (" ", "\n", "\r\n")] + [f"{passage} {passage}"]
    for text in lines:
        out.append("\n".join([text, "", text + " more", text.replace(" ", "  "), prose(rng, 9), "short one", text.split(" ", 1)[1]]))
    out.append("\n".join(prose(rng, 12) for _ in range(3000)) + " " + "long" * 5000)
    return out


@pytest.fixture(scope="session")
def rows():
    texts = _texts()
    return [(3 * i + 1, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows with two more columns, named like some that the operators use."""
    return spark.createDataFrame([(i, text, "r", "w") for i, text in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
