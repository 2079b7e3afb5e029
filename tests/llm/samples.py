"""Small made-up documents with copies, shared passages and odd rows."""

import random

COLUMNS = "doc_id long, text string, source string, row string, n_words string, size string, score string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(n))


def documents(seed: int = 1) -> list[tuple]:
    """Rows of ``COLUMNS``: originals, edited copies, odd texts, and rows that come twice."""
    rng = random.Random(seed)
    passage = prose(rng, 60)
    texts = []
    for _ in range(12):
        words = prose(rng, rng.randint(30, 200)).split()
        for edits in (0, 0, 1, 2, 5, 12):
            copy = list(words)
            for place in rng.sample(range(len(copy)), edits):
                copy[place] = prose(rng, 1)
            texts.append(" ".join(copy))
        texts.append(" ".join([*words[:20], passage, *words[20:]]))
    texts += [None, "", " \t\n ", "one", "One two", "one two", "a b c d e", "é" * 400, "ü ß é " * 50, prose(rng, 30_000), "x" * 5_000]
    texts += ["\n".join(["the same line again"] * 5), "#### $$$$ " * 20]
    rng.shuffle(texts)
    rows = [(i * 3, t, f"s{i % 4}" if i % 9 else None, "r", "w", "z", None) for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[1]]


def frame(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, COLUMNS)


def words(text: str | None, letters_only: bool = False) -> list[str]:
    """Words of a text with A-Z lower-cased, taken one character at a time."""
    found, word = [], ""
    for c in (text or "") + " ":
        c = chr(ord(c) + 32) if "A" <= c <= "Z" else c
        blank = (ord(c) < 128 and not c.isalnum()) if letters_only else c in " \t\n\x0b\x0c\r"
        if not blank:
            word += c
        elif word:
            found.append(word)
            word = ""
    return found
