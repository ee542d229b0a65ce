"""Shared helpers and small synthetic inputs for the corpus operator tests."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id digest row count rank label draw score rejected fingerprint first stays window shingle n_words n_tokens"
    " start length offset sequence_id vector pivot nearest segment header canonical_url outcome original toxic"
    " part fails words cell groups pair rare block shard"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t",
    "a",
    "12 34 !!",
    "naïve café ☕ 𝄞 日本語",
    "nul\x00byte",
    "A B C\r\n",
]


def create_df(spark, rows, schema="doc_id long, text string"):
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(struct_type.names, row)) for row in rows],
            to_arrow_schema(struct_type),
        ),
        struct_type,
    )


def create_documents_df(spark, texts):
    """Create a documents DataFrame with zero-based IDs and extra columns that collide with internal column names."""
    return with_conflicting_columns(create_df(spark, enumerate(texts)))


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_by_id(df, id_column="doc_id"):
    rows = df.collect()
    rows_by_id = {row[id_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "nu", "pe", "ra", "si", "to", "vu", "we"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df):
    assert not any(
        keyword in get_executed_plan(df) for keyword in ["Python", "Pandas", "Arrow"]
    )
