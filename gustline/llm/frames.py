"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from gustline.operators.skew import SizeAwareLookup
from gustline.scratch import materialize
from gustline.session import configure

_CHECKPOINT_CONF = {
    # Shuffle files are no longer needed once a result is checkpointed to shared storage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared checkpoint directory and clean up upstream shuffle files."""
    conf = configure(df.sparkSession).conf
    original_conf = {name: conf.get(name) for name in _CHECKPOINT_CONF}
    try:
        for name, value in _CHECKPOINT_CONF.items():
            conf.set(name, value)
        return materialize(df)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def materialize_and_sum(df: DataFrame, value: Column) -> tuple[DataFrame, int]:
    """Materialize `df` with `store` and compute the sum of `value` in the same pass."""
    observation = Observation()
    materialized_df = store(df.observe(observation, F.sum(value).alias("total")))
    return materialized_df, observation.get["total"] or 0


def digest(text: Column) -> Column:
    """Return the first 16 bytes of the SHA-256 hash of `text`, treating null as an empty string."""
    return F.substring(F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)), 1, 16)


def document_key() -> Column:
    """Build a non-null join key shared only by rows with the same `doc_id` and `text`."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return digest(F.concat_ws(":", doc_id, "text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_columns(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, sparse: bool = False
) -> DataFrame:
    """Left join `lookup_df` onto `df`, matching `join_key` to the lookup's `key` column.

    Set `sparse` if `lookup_df` is often small, so that its size is checked for a broadcast join.
    Otherwise both sides are shuffled, and adaptive query execution handles skewed keys.
    """
    key_col = unique_column_name(df, "_key")
    lookup_df = lookup_df.withColumnRenamed("key", key_col)
    keyed_df = df.withColumn(key_col, join_key).drop(
        *(set(lookup_df.columns) - {key_col})
    )
    if sparse:
        return (
            SizeAwareLookup(lookup_df, [key_col]).join(keyed_df, "left").drop(key_col)
        )
    return keyed_df.join(lookup_df, key_col, "left").drop(key_col)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of an expensive struct expression as a top-level column.

    The struct passes through a generator so that downstream filters do not re-evaluate it.
    """
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct).withColumn(
        temp_col, F.explode_outer(F.array(temp_col))
    )
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_row_index(df: DataFrame, index_col: str, *sort_cols: Column) -> DataFrame:
    """Add a zero-based row index ordered by `sort_cols` without moving all rows to one partition."""
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    sorted_df = store(sorted_df.withColumn(index_col, F.monotonically_increasing_id()))
    part_col = unique_column_name(sorted_df, "_part")
    offset_col = unique_column_name(sorted_df, "_first")
    sorted_df = sorted_df.withColumn(part_col, F.shiftright(index_col, _ROW_BITS))
    offset = F.sum("count").over(Window.orderBy(part_col)) - F.col("count")
    # Small enough to broadcast: one row per shuffle partition.
    offsets = F.broadcast(
        sorted_df.groupBy(part_col).count().select(part_col, offset.alias(offset_col))
    )
    row_index = F.col(offset_col) + F.col(index_col).bitwiseAND(2**_ROW_BITS - 1)
    return (
        sorted_df.join(offsets, part_col)
        .withColumn(index_col, row_index)
        .drop(part_col, offset_col)
    )
