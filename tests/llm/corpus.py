"""Small test corpora and related helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    """row ROW_ found cut fingerprint score label host kept ids start n_words count
    length_before shard block digest payload place part _salt words at run template term phrase
    buckets rank""".split()
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "One"),
    (5, "ÉCOLE École école İ ß Σίσυφος, 你好。 no-break space \U0001f6b2 é."),
    (6, "It's 12,5 -- a\x00b\x1cc <|endoftext|> 'S end.!? ... x.Y"),
    (7, generate_text(1, 30_000, vocabulary=300)),
    (8, "z" * 70_000),
    (9, "the same row twice over"),
    (9, "the same row twice over"),
    (9, "another text under the same id"),
    (None, "a text without an id"),
    (None, None),
    (-(2**63), "THE SAME\nROW  twice over"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, plus conflicting columns."""
    records = [dict(zip(("doc_id", "text", "lang", "source"), row)) for row in rows]
    for record in records:
        record["n_chars"] = record["text"] and len(record["text"]) or None
    return with_conflicting_columns(
        make_df(spark, records, DOCUMENTS_SCHEMA).coalesce(2)
    )


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def fold_case(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as ``builders.collect_sorted``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_gradients_match(weights: dict, gradients: dict, loss_fn) -> None:
    """Check each gradient against a central finite difference along a random direction."""
    rng = np.random.default_rng(0)
    assert set(gradients) == set(weights)
    for name, values in weights.items():
        step = 1e-7 * rng.normal(size=values.shape)
        loss_delta = loss_fn(weights | {name: values + step}) - loss_fn(
            weights | {name: values - step}
        )
        assert loss_delta / 2 == pytest.approx(
            (gradients[name] * step).sum(), rel=1e-4, abs=0
        ), name
