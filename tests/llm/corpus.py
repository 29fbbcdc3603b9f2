"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Callable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from loadledger.sources.scratch import ScratchFolder
from tests.support import assert_same_rows, physical_plan

SYLLABLES = "ka lo mi ne su ra té bü vo shi an el or um".split()

ODD_TEXTS = [
    None,
    "",
    " ",
    " \n\t ",
    "x",
    "It's 3.14, isn't it?  We'll see...\r\n\r\n  Fine,ok.'s",
    "nul \x00 bytes \x1c\x1f and \x7f controls\x0b\x0c",
    "wide\u00a0 spaces\u2003\n\u3000 and\u0085 \u2028 more\u00a0",
    "e\u0301 \u0301accent İstanbul ΟΔΟΣ. ﬁ 漢字かな 🙂👩\u200d👩\u200d👧 \ufeffmark \u0558\u088f",
    "before  <|endoftext|>after <|startoftext|>. <|ENDOFTEXT|> <|endoftext",
]


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate synthetic words. Different seeds have no 5-gram in common."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate synthetic sentences and paragraphs totalling `num_words` words."""
    rng, text = random.Random(-seed), ""
    for word in generate_words(seed, num_words):
        text += word.capitalize() if text[-2:-1] in ("", ".") else word
        text += rng.choices([" ", ", ", ". ", ".\n"], [40, 4, 4, 1])[0]
    return text.strip()


def make_documents(
    spark: SparkSession, texts: list[str | None] | dict[int, str | None]
) -> DataFrame:
    """Build a documents DataFrame, using dict keys or list indices as `doc_id`."""
    rows = list(texts.items() if isinstance(texts, dict) else enumerate(texts))
    return spark.createDataFrame(rows, "doc_id long, text string")


def sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def sample_texts(data_dir: str) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in sample_rows(data_dir, "documents")}


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by `id_col`, asserting that the ids are unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}


def assert_equals_sql(result: DataFrame, sql: str, **tables: DataFrame) -> None:
    """Assert that `result` has the same columns, types and rows as `sql` run on `tables` in DuckDB."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table.toArrow())
        expected = connection.sql(sql).to_arrow_table()
    actual = result.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def assert_runs_no_python(monkeypatch, build_df: Callable[[], DataFrame]) -> None:
    """Assert that neither the result nor any materialized intermediate table runs Python on executors."""
    plans, original_keep = [], ScratchFolder.keep

    def spy_keep(
        folder: ScratchFolder, rows: DataFrame, name: str = "rows"
    ) -> DataFrame:
        plans.append(physical_plan(rows))
        return original_keep(folder, rows, name)

    monkeypatch.setattr(ScratchFolder, "keep", spy_keep)
    plans.append(physical_plan(build_df()))
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )
