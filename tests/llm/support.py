"""Test helpers for building small synthetic corpora and checking results."""

from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import get_physical_plan

# Syllables for each synthetic language. The first two languages are closely related.
SYLLABLES = {
    "de": "der die und sch ein ge ver ung ich en keit zu",
    "nl": "de het en sch een ge ver ing ij aa heid zo",
    "es": "el la ción os que ado ña ri de mente ue co",
    "ru": "на по сти ов ние пре ка то ль ый за ро",
    "zh": "的 是 在 人 有 我 他 这 中 大 来 上",
}

# Names the operators use for temporary columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "_key",
        "_right__key",
        "_fact",
        "_value",
        "_size",
        "_lot",
        "_slot",
        "_code",
        "col",
    ),
    *("pos", "node", "size", "hash", "label", "id", "rank", "_column0", "odd.`name"),
)


def prose(seed: object, n_words: int = 80, lang: str = "de") -> str:
    """Generate deterministic synthetic sentences from the syllables of ``lang``."""
    rng = Random(f"{lang}{seed}")
    syllables = SYLLABLES[lang].split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return " ".join(f"{word}." if rng.random() < 0.1 else word for word in words)


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at ``positions`` with placeholders containing ``tag``."""
    positions = set(positions)
    return " ".join(
        f"new{tag}x{n}" if n in positions else w for n, w in enumerate(text.split())
    )


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a three-partition DataFrame via Arrow, so its plan needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(table, struct_type).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return frame(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns with collision-prone names, each holding its own name as its value."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)}
    )


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows in order as dicts, asserting any ``CONFLICTING_COLUMN_NAMES`` are unchanged."""
    records = df.toArrow().to_pylist()
    assert len(set(df.columns)) == len(df.columns)
    if set(CONFLICTING_COLUMN_NAMES[-1:]) & set(df.columns):
        assert all(
            row[name] == name for row in records for name in CONFLICTING_COLUMN_NAMES
        )
    return records


def run_duckdb_query(query: str, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB SQL query against the named Arrow tables."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(query).to_arrow_table()


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    return any(
        marker in get_physical_plan(df)
        for marker in ("EvalPython", "InArrow", "InPandas")
    )
