"""Synthetic test corpus, including the edge-case rows that every operator must handle."""

import re
import string
from collections.abc import Iterable
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import make_df

SYLLABLES = "ba de fé gu ho ka mu ne pa ro su vö wa ze".split()
VOCABULARY = ["".join(syllables) for syllables in product(SYLLABLES, repeat=3)]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    a.b component_id count draw dropped fingerprint host ids key layout line lines n_lines n_words offset row score
    shard site start step text_hash token toxic vertex _salt _slice
""".split()

Row = tuple[int | None, str | None]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(Random(seed).choices(VOCABULARY, k=n_words))


EDGE_CASE_ROWS: list[Row] = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\v\f "),
    (-4, "One"),
    (-5, "  Two\n\nWORDS \n"),
    (-6, "ÉTÉ été 😀 ß İ a\0b \x1c x\x85y <|endoftext|> 日本語"),
    (-7, generate_text(-7, 30)),
    (-7, generate_text(-7, 30)),
    (None, generate_text(-800, 30)),
    (2**62, generate_text(-900, 60_000)),
]


def lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a documents DataFrame with extra columns that conflict with the operators' internal column names."""
    return with_conflicting_columns(
        make_df(spark, rows, doc_id="bigint", text="string")
    )


def with_extra_values(rows: Iterable[Row]) -> list[tuple]:
    """Extend each row with the values of the extra columns that ``documents`` adds."""
    return [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in rows]


def stored_rows(snapshot_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(
                f"{snapshot_dir}/{table_name}.parquet", columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )


def write_tables(output_dir: Path, **tables: dict[str, list]) -> str:
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)
