"""Load files with schema drift (added, dropped or retyped columns) into one declared table."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.conversion import conversion_sql, parse_text_sql
from quadrangle.model.spec import TableSpec
from quadrangle.model.tables import TABLES
from quadrangle.operators.binding import default_sql
from quadrangle.operators.joins import union_all
from quadrangle.sources.file_layouts import FileLayout, file_layouts
from quadrangle.sources.staged import CELLS_TYPE
from quadrangle.sources.warehouse import Change, Warehouse

SCHEMA_MISMATCH = "misfit"

_REPORT_SCHEMA = (
    "layout int, n_files bigint, first_file string, "
    "added_columns array<string>, missing_columns array<string>, retyped_columns array<string>"
)


def load_drifted_files(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    *,
    table: str = "registration",
) -> DataFrame:
    """Overwrite a warehouse table from Parquet files whose schemas differ from the table's and from each other.

    Column names match case-insensitively and extra columns are dropped. A missing column gets its constant default,
    or null if it has none; existing nulls stay null. Values are cast as in an insert: decimals are rounded, and a
    timestamp cast to a date uses the session time zone if it is zone-aware. No other rule is checked. A row with a
    value that cannot be cast is quarantined, with its ``source_file`` and the original values in ``cells``.

    Returns every row with its first ``misfit_column``, if any. A schema drift report with one row per file layout is
    written to ``<target>/file_layouts/<table>`` in the same commit. A non-Parquet file fails the load.
    """
    warehouse = Warehouse(spark, target)
    spec = TABLES[table]
    layouts = file_layouts(spark, folder)
    drift_report = [
        (layout_id, *_describe_schema_drift(layout, spec))
        for layout_id, layout in enumerate(layouts, start=1)
    ]

    # Include an empty DataFrame so that the result has a schema even when there are no files.
    empty_df = spark.range(0).select(F.lit("").alias("file_path"))
    input_dfs = [empty_df, *(_with_file_path(layout.read(spark)) for layout in layouts)]
    n_rows = union_all(df.select() for df in input_dfs).count()

    txn = Change(warehouse)
    written_df = txn.load(
        table,
        union_all(_conform_to_schema(df, spec) for df in input_dfs),
        warehouse.ranges_for(n_rows),
    )
    txn.record(
        warehouse.files(f"file_layouts/{table}"),
        spark.createDataFrame(drift_report, _REPORT_SCHEMA).repartition(1),
    )
    txn.commit()
    return written_df.select(
        *spec.columns, F.get("cells.name", 0).alias("misfit_column")
    )


def _describe_schema_drift(layout: FileLayout, spec: TableSpec) -> tuple:
    source_types = {
        field.name.lower(): field.dataType.simpleString() for field in layout.schema
    }
    name_counts = Counter(name.lower() for name in layout.schema.names)
    if ambiguous := [name for name, n in name_counts.items() if n > 1]:
        raise ValueError(
            f"{layout.files[0]} has several columns named {', '.join(ambiguous)}"
        )
    return (
        len(layout.files),
        layout.files[0],
        [name for name in layout.schema.names if name.lower() not in spec.columns],
        [name for name in spec.columns if name not in source_types],
        [
            f"{field.name} {source_types[field.name]}"
            for field in spec.fields
            if source_types.get(field.name, field.type) != field.type
        ],
    )


def _with_file_path(df: DataFrame) -> DataFrame:
    return df.select("*", df.metadataColumn("_metadata")["file_path"])


def _conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast one layout's rows to the declared schema and flag cast failures. The last column must be the file path."""
    raw_columns = {
        name.lower(): f"raw_{position}" for position, name in enumerate(df.columns[:-1])
    }
    df = df.toDF(*raw_columns.values(), "file")
    source_types = dict(df.dtypes)
    value_exprs = []
    cast_checks = []
    for field in spec.fields:
        if (raw_column := raw_columns.get(field.name)) is None:
            value_exprs.append(
                f"{parse_text_sql(default_sql(field, load_date='NULL'), field.type)} AS {field.name}"
            )
        else:
            value_exprs.append(
                f"{conversion_sql(raw_column, source_types[raw_column], field.type)} AS {field.name}"
            )
            cell = f"struct('{field.name}' AS name, string({raw_column}) AS value)"
            cast_checks.append(
                (f"{raw_column} IS NOT NULL AND {field.name} IS NULL", cell)
            )

    has_cast_error = " OR ".join(["false", *(failed for failed, _ in cast_checks)])
    cells = ", ".join(f"if({failed}, {cell}, NULL)" for failed, cell in cast_checks)
    return df.selectExpr("*", *value_exprs).selectExpr(
        *spec.columns,
        f"if({has_cast_error}, '{SCHEMA_MISMATCH}', NULL) AS rejection",
        f"if({has_cast_error}, file, NULL) AS source_file",
        f"CAST(if({has_cast_error}, array_compact(array({cells})), NULL) AS {CELLS_TYPE}) AS cells",
        "'conversion:' || array_join(cells.name, ', conversion:') AS reason",
    )
