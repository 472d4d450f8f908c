"""Made-up documents for the corpus tests: a hot source, copies, empty and null texts, repeated rows, a clashing column."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, size string"


def documents(spark, count: int = 120, seed: int = 3):
    draw = random.Random(seed)
    words = ["ale", "brook", "cinder", "dune", "ember", "frost", "gale", "heath", "isle", "jetty", "Zürich", "naïve"]
    rows = [(i, " ".join(draw.choices(words, k=draw.randint(5, 400))), draw.choice(["a", "a", "a", "b", "é"]), "x") for i in range(count)]
    rows += [(1000 + i, rows[7][1], "a", "x") for i in range(count // 3)]
    rows += [(2000, None, "b", None), (2001, "", None, "x"), (None, "no id here", None, "x"), rows[3], rows[3], (2002, "word\n" * 3000, "b", "x")]
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
