"""Small synthetic corpora and helpers for the tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00",
    "a b c",
    "😀 漢字 É é",
    "7 + 7",
]


def create_documents_df(
    spark: SparkSession, rows: list, extra_ddl: str = ""
) -> DataFrame:
    return spark.createDataFrame(rows, f"doc_id long, text string{extra_ddl}")


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"wé{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def generate_rows_with_duplicates(seed: int) -> list[tuple]:
    """Generate rows with exact and near-duplicate texts.

    Also includes a frequent passage, periodic and edge-case texts, duplicate rows and null ids.
    """
    rng = random.Random(seed)
    base_text = random_text(rng, 300)
    shared_passage = random_text(rng, 60)
    repeated_passage = random_text(rng, 45)
    texts = [random_text(rng, rng.randrange(1, 200)) for _ in range(30)]
    texts += [
        base_text,
        base_text,
        base_text.replace(" ", "\n"),
        *(apply_random_edits(rng, base_text, 4) for _ in range(12)),
    ]
    texts += [
        f"{random_text(rng, 9)} {shared_passage} {random_text(rng, 9)}"
        for _ in range(40)
    ]
    texts += [
        f"{repeated_passage} {random_text(rng, 20)} {repeated_passage}",
        "la " * 36,
        "lo " * 35,
        "tick tock " * 90,
    ]
    texts += [
        "a" * 700,
        "a" * 90,
        random_text(rng, 400, 2),
        random_text(rng, 400, 2),
        *EDGE_CASE_TEXTS,
    ]
    doc_ids = rng.sample(range(-50, 1000), len(texts))
    null_id_text = random_text(rng, 80)
    duplicate_id_text = random_text(rng, 80)
    return [
        *zip(doc_ids, texts, strict=True),
        *[(2**62, duplicate_id_text)] * 2,
        (2**62, shared_passage),
        (None, null_id_text),
        (5000, null_id_text),
        (None, base_text),
    ]


def with_conflicting_columns(docs_df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns or need escaping."""
    column_names = (
        "block",
        "key",
        "row",
        "chunks",
        "_0",
        "_3",
        "_row_key",
        "_twin",
        "a.b",
        *column_names,
    )
    return docs_df.withColumns({name: F.lit(f"own {name}") for name in column_names})


def preserves_extra_columns(result_df: DataFrame) -> bool:
    row = result_df.first()
    return all(
        row[name] == f"own {name}" for name in ("block", "key", "_0", "_twin", "a.b")
    )


def in_order(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
