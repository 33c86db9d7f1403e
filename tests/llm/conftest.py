import os
import random

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Invented words: each language has its own syllables, so that languages and quality can be learned from few rows.
SYLLABLES = {"en": ["the", "ing", "and", "ou", "er"], "de": ["sch", "ung", "ein", "ich", "ö"], "fr": ["eau", "eux", "oi", "é", "que"]}


def prose(seed: int, lang: str = "en", words: int = 80) -> str:
    """Made-up text that no other seed repeats."""
    pick = random.Random(f"{seed}{lang}")
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 4))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="session")
def write_tables(spark, tmp_path_factory):
    """Writes made-up documents, labels and benchmark rows; returns their folder."""

    def write(documents, labels=(), benchmark=()):
        folder = str(tmp_path_factory.mktemp("tables"))
        rows = [(*row, None, None, None)[:5] if len(row) < 5 else row for row in documents]
        spark.createDataFrame(rows, DOCUMENTS).write.parquet(os.path.join(folder, "documents.parquet"))
        spark.createDataFrame(list(labels), "doc_id bigint, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
        spark.createDataFrame(list(benchmark), "item_id bigint, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
        return folder

    return write


@pytest.fixture(scope="session")
def odd_tables(write_tables):
    """Null and empty texts, null and repeated ids, repeated rows, a long text, a long word, and odd characters."""
    texts = [None, "", " \n\t", "x", prose(1), prose(1), "é🙂\x1c\x85 ", "a1" * 30_000, prose(2, words=30_000), "word " * 3000, "!" * 500]
    rows = [(i, text, "en" if i % 2 else None) for i, text in enumerate(texts)]
    rows += [(None, None), (None, prose(3)), (None, prose(3)), (4, prose(1)), (4, prose(1))]
    return write_tables(rows, [(4, 1, 0), (4, 1, 0), (7, 0, None), (9, None, 1), (None, 1, 1)], [(None, prose(2, words=12)), (1, None), (1, ""), (2, prose(1)), (2, prose(1))])


@pytest.fixture(scope="session")
def empty_tables(write_tables):
    return write_tables([])
