"""Helpers for building small test corpora from synthetic words."""

import random
from collections.abc import Hashable, Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = """
    a b at block cells char_sums chunk col component count document draw edits end epoch fingerprint group hash host
    item key kind n_tokens node offset path payload place position problems rule shard shingle size space spans stack
    start token_sums toxic vector verdict weight _range
""".split()


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices("bdfgklmnprstaeiou", k=rng.randint(3, 7)))
        for _ in range(n_words)
    ]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame with extra string columns to expose column name collisions."""
    base_df = spark.createDataFrame(
        spark.sparkContext.parallelize(list(rows), 3), schema
    )
    extra_columns = {
        name: F.lit("extra") for name in CLASHING_NAMES if name not in base_df.columns
    }
    return base_df.cache().withColumns(extra_columns)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table_name}.parquet", columns=[*columns]
        ).to_pylist()
    ]


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component, including itself."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components
