"""Small tables for the tests of this folder, with odd rows among plain ones."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone green walk paper light under seven market cloud early winter glass north bread".split()


def prose(seed: int, words: int) -> str:
    """Made-up prose: random words with a number now and then."""
    draw = random.Random(seed)
    chosen = [(draw.choice(WORDS), draw.randrange(3000)) for _ in range(words)]
    return " ".join(f"{word}{number}" if number < 1000 else word for word, number in chosen)


def documents(spark, texts: dict, sources: dict | None = None):
    """A table ``documents`` from texts by doc_id, with a column that operators may want to add themselves."""
    rows = [(i, t, "en", (sources or {}).get(i, "a"), len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "'theirs' as component", "1 as size", "2 as bucket")
