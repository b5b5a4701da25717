"""Small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taxotrend.llm.tables import TABLE_SCHEMAS
from tests.support import make_arrow_table, make_df

# Names of the operators' intermediate columns, plus a dotted name that needs quoting.
COLLIDING_COLUMNS = "row id key lane lanes node digest position word lines host page size head a.b".split()
_SYLLABLES = "ka lo mi ne ru sa té vo wi zu ba dö".split()


def words(rng: random.Random, word_count: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    ]


def generate_text(seed, word_count: int) -> str:
    return " ".join(words(random.Random(seed), word_count))


def add_colliding_columns(df):
    """Add any missing ``COLLIDING_COLUMNS``, each filled with its own name."""
    missing_columns = [name for name in COLLIDING_COLUMNS if name not in df.columns]
    return df.select("*", *(F.lit(name).alias(name) for name in missing_columns))


def documents(spark, texts):
    """Build a DataFrame of ``doc_id``, ``text`` and colliding columns from a dict or pairs."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return add_colliding_columns(make_df(spark, rows, "doc_id long, text string"))


def assert_colliding_columns_preserved(result, *excluded_columns):
    names = [name for name in COLLIDING_COLUMNS if name not in excluded_columns]
    assert all(set(result[name].to_pylist()) == {name} for name in names)


def write_corpus(output_dir: Path, **tables) -> str:
    """Write all corpus tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = make_arrow_table(tables.get(name, []), StructType.fromDDL(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def read_column(data_dir: str, table_name: str, column: str) -> dict:
    """Read a Parquet column into a dict keyed by the table's id (its first column)."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))
