"""Replay archived rows, unchanged, in their original input format.

Jobs read directories of files. Replaying an archive into such a directory allows tables to be
rebuilt after the original files are gone, and job changes to be tested on real historical data.
"""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow import RecordBatch, fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.operators import skew
from gustline.schema import CSV_FIELDS
from gustline.sources.csv_folder import PARTS_PREFIX
from gustline.sources.files import HadoopFileSystem

# Gzip part files are not splittable (each is read by a single task), so cap their size.
_RECORDS_PER_PART = 500_000


def _needs_repartition(records: DataFrame) -> bool:
    """Return whether writing with the current partitioning would produce many small files."""
    source_partitions_df = records.select(
        "source_file", F.spark_partition_id().alias("task")
    ).distinct()
    count_exprs = (
        F.count("*"),
        F.approx_count_distinct("source_file"),
        F.approx_count_distinct("task"),
    )
    num_files, num_sources, num_tasks = source_partitions_df.agg(*count_exprs).first()
    return num_files > 2 * (num_sources + num_tasks)


def export_records(records: DataFrame, output_dir: str) -> None:
    """Append raw records to `output_dir` as gzipped CSV files, partitioned by `source_file`."""
    records = records.select("source_file", *CSV_FIELDS)
    with skew.counted_scans(records):
        if _needs_repartition(records):
            records = records.hint("rebalance", "source_file")
        (
            records.write.partitionBy("source_file")
            .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
            .options(maxRecordsPerFile=_RECORDS_PER_PART)
            .csv(output_dir, mode="append", header=True, escape='"', compression="gzip")
        )


def export_uploads(uploads: DataFrame, output_dir: str) -> None:
    """Write each row's `content` byte for byte to the file `file_name`, on the executors."""
    hadoop_fs = HadoopFileSystem(uploads.sparkSession, output_dir)
    hadoop_fs.make_folder(output_dir)
    uri = re.sub("^s3a:", "s3:", hadoop_fs.uri(output_dir))

    def write_files(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
        arrow_fs, root = fs.FileSystem.from_uri(quote(uri, safe="%/:@"))
        for batch in batches:
            for name, content in zip(*batch.to_pydict().values(), strict=True):
                if not re.fullmatch(r"[A-Za-z0-9][\w.-]*\.csv", name, re.ASCII):
                    # Encode unsafe names: Spark might skip or try to decompress the file, or the
                    # path might escape the output directory.
                    partition_dir = PARTS_PREFIX + quote(name, safe="")
                    arrow_fs.create_dir(f"{root}/{partition_dir}")
                    name = f"{partition_dir}/upload.csv"
                # Readers ignore the temporary file, and a retried task overwrites the same target.
                temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
                with arrow_fs.open_output_stream(temp_path, compression=None) as file:
                    file.write(content.encode())
                arrow_fs.move(temp_path, f"{root}/{name}")
            yield batch.select(["file_name"])

    written_df = uploads.select("file_name", "content").mapInArrow(
        write_files, "file_name string"
    )
    written_df.write.format("noop").mode("append").save()


def assign_batch_number(df: DataFrame, arrival_col: str, num_batches: int) -> Column:
    """Bucket rows by arrival time into similarly sized batches, numbered 0 to `num_batches` - 1."""
    arrival_micros = F.unix_micros(arrival_col)
    quantiles = [batch_number / num_batches for batch_number in range(1, num_batches)]
    cutoffs = (
        df.agg(F.percentile_approx(arrival_micros, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    return sum(
        ((arrival_micros > cutoff).cast("int") for cutoff in cutoffs or []), F.lit(0)
    )


def deliver_batches(
    df: DataFrame, arrival_col: str, num_batches: int, output_dir: str
) -> Iterator[int]:
    """Stage rows as Parquet, then move one complete batch into `output_dir` per iteration."""
    hadoop_fs = HadoopFileSystem(df.sparkSession, output_dir)
    staging_dir = f"{output_dir}/_waiting"
    batched_df = df.withColumn(
        "wave", assign_batch_number(df, arrival_col, num_batches)
    )
    batched_df.write.partitionBy("wave").parquet(staging_dir)
    for batch_number in range(num_batches):
        if hadoop_fs.exists(f"{staging_dir}/wave={batch_number}"):
            hadoop_fs.rename(
                f"{staging_dir}/wave={batch_number}",
                f"{output_dir}/wave-{batch_number}",
            )
        else:
            # Deliver empty batches too, so that jobs create their tables even without rows.
            df.filter(F.lit(False)).write.parquet(f"{output_dir}/wave-{batch_number}")
        yield batch_number
