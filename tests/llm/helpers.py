"""Small made-up documents for the text operators, odd rows included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _words string"


def prose(seed: int, n: int) -> str:
    """Made-up text of n words; equal seeds give equal texts."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


def table(spark, texts, source="s"):
    """A documents table with an extra column whose name operators use inside."""
    rows = [(k, x, "en", source, len(x or ""), "extra") for k, x in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_rows(spark):
    """Null ids, texts and sources, empty, blank and very long texts, and repeated rows."""
    texts = [None, "", " \n\t ", "one", prose(1, 60), prose(1, 60), prose(2, 30_000)]
    rows = [(k, x, "en", "s", 0, "extra") for k, x in enumerate(texts)]
    rows += [rows[4], (None, prose(3, 40), None, None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)
