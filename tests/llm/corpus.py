"""Small test corpora. All texts, insults and pages are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi ru sé ta ni vo zu pe ña do 猫 ße".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "two words",
    "É İ ẞ UPPER lower",
    "no\xa0break \u2003wide\u3000 \x85 next\x1c\x1f \x00 nul",
    "it's  THEY'RE 'll '' 12,345.67e8\r\n\r\n  tail \n",
    "<|endoftext|> 🚢👩\u200d👩\u200d👧 é � \U0010ffff",
    "#*$% a&b|c <d>\n#*$% a&b|c <d>\n\n\n#*$% a&b|c <d> ",
    "echo " * 3000,
    "x" * 70_000,
]

# Column names that collide with the operators' internal columns or need special quoting.
CONFLICTING_COLUMNS = (
    "carried host spread result both cut leads line_hashes tree hashes pieces group lane records"
    " text_id variant run_starts label draw count _slice _key_hash a.b `c` SCORE"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_sentence(rng: random.Random, n_words: int) -> str:
    random_words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(random_words).capitalize() + "."


def generate_text(rng: random.Random, n_lines: int = 6) -> str:
    return "\n".join(
        generate_sentence(rng, rng.randint(10, 25)) for _ in range(n_lines)
    )


def make_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame from ``(doc_id, text[, source])`` tuples."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def make_edge_case_rows(texts: Iterable[str] = ()) -> list[tuple]:
    """Build rows from ``texts`` and the edge-case texts.

    Includes positive and negative IDs, a duplicate row and a row with a null ID.
    """
    rng = random.Random(1)
    indexed_texts = enumerate(
        [*texts, *EDGE_CASE_TEXTS, generate_text(rng, 2500), generate_text(rng)]
    )
    rows = [((index - 3) * 2**33, text) for index, text in indexed_texts]
    return [*rows, rows[-1], (None, generate_text(rng))]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    """Assert that extra columns are unchanged unless replaced by an output of the same name."""
    replaced_columns = {"SCORE"} if "score" in result_df.columns else set()
    row = result_df.head().asDict()
    assert {
        name for name in CONFLICTING_COLUMNS if row.get(name) != "mine"
    } == replaced_columns
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``rows_of``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
