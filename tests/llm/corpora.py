"""Builders for small test corpora. All generated text is synthetic."""

import hashlib
import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersift.session import create_local_df

# Column names that the operators use internally.
CLASHING_NAMES = (
    "shard blob holder fingerprint group cell bucket doc_key text_key document dropped lines size target copies weight "
    "score kept n_words host winners lang_pred is_trusted findings place spans contaminated"
).split() + ["dotted.name"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ünï cödé 𝒳   İ\x00\x1f end",
    "\n\n",
    "a\r\nb\n",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def make_random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def make_overlapping_documents(seed: int, count: int) -> list[tuple[int, str]]:
    """Generate documents with shuffled ids that mix random text with random substrings of a few shared passages."""
    rng = random.Random(seed)
    passages = [make_random_text(rng, 90) for _ in range(4)] + [
        "la " * 150,
        "tick tock tack " * 40,
    ]

    def make_chunk() -> str:
        passage = rng.choice(passages)
        start = rng.randrange(len(passage))
        return rng.choice(
            [
                make_random_text(rng, rng.randint(1, 30)),
                passage[start : start + rng.randint(20, 450)],
            ]
        )

    ids = rng.sample(range(-count, 10 * count), count)
    return [
        (
            doc_id,
            rng.choice(["", " ", "\n"]).join(
                make_chunk() for _ in range(rng.randint(1, 6))
            ),
        )
        for doc_id in ids
    ]


def make_edge_case_rows(first_id: int) -> list[tuple[int | None, str | None]]:
    """Build rows covering edge-case texts, a very long text, a duplicate row, a duplicate id and null ids."""
    rng = random.Random(first_id)
    duplicate_text = make_random_text(rng, 60)
    long_text = make_random_text(rng, 15_000)
    texts = [*EDGE_CASE_TEXTS, f"{long_text} {long_text[:5_000]}", duplicate_text]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], make_random_text(rng, 60)),
        (None, make_random_text(rng, 60)),
        (None, None),
    ]


def make_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Build a DataFrame with extra columns to catch name collisions with the operators' internal columns."""
    return create_local_df(spark, schema, rows).withColumns(
        {name: F.lit("extra") for name in CLASHING_NAMES}
    )


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]
