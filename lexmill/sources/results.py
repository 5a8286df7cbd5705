"""Result I/O: `term<TAB>count` lines, `term<TAB>[id, id]` lines, tiers and reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill import storage
from lexmill.sources.files import write_fragments

COUNT_SCHEMA = "term string, n bigint"

_MAX_BLOCK_SENTINEL = 2**63 - 1


def write_counts(counts: DataFrame, folder: str) -> None:
    """Write (`term`, `n`) as tab-separated lines to a new folder."""
    storage.require_absent(counts.sparkSession, folder)
    counts.select(F.concat_ws("\t", "term", "n")).write.text(folder)


def read_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read saved counts as (`term`, `n`)."""
    reader = spark.read.schema(COUNT_SCHEMA).options(
        sep="\t", quote="", mode="FAILFAST"
    )
    return reader.csv(storage.escape_glob(folder))


def write_index(blocks: DataFrame, folder: str) -> None:
    """Write the output of `build_blocked_index` to a new folder, one line per term.

    Document IDs are not escaped. Each term that was split into blocks is streamed to a separate
    file, so its line can exceed Spark's maximum row size.
    """
    block_no = F.col("block_no")
    prefix = F.when(block_no == 0, F.concat("term", F.lit("\t["))).otherwise(", ")
    content = F.concat(prefix, F.array_join("doc_ids", ", "))
    unsplit_lines = blocks.filter(~F.col("is_split")).select(
        F.concat(content, F.lit("]"))
    )

    block = F.struct(block_no, content.alias("content"))
    suffix = F.struct(
        F.lit(_MAX_BLOCK_SENTINEL).alias("block_no"), F.lit("]\n").alias("content")
    )
    fragments = blocks.filter("is_split").select(
        F.concat(F.lit("part-term-"), F.sha1("term"), F.lit(".txt")).alias("name"),
        F.inline(
            F.when(block_no == 0, F.array(block, suffix)).otherwise(F.array(block))
        ),
    )

    storage.require_absent(blocks.sparkSession, folder)
    if not fragments.isEmpty():
        write_fragments(fragments, folder, "block_no")
    # Run Spark's writer last, because its _SUCCESS file marks the folder as complete.
    unsplit_lines.write.mode("append").text(folder)


def read_result_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read saved counts or a saved index as (`term`, `line`)."""
    return spark.read.text(storage.escape_glob(folder)).select(
        F.substring_index("value", "\t", 1).alias("term"), F.col("value").alias("line")
    )


def write_tiers(
    df: DataFrame,
    folder: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write `df` to a new folder, partitioned by `tier` to allow partition pruning."""
    storage.require_absent(df.sparkSession, folder)
    df.write.partitionBy("tier", *partition_by).save(folder, file_format)


def write_report(
    lines: DataFrame, header: Sequence[str], order_by: str, folder: str
) -> None:
    """Write the header, then the sorted `line` values, to a new folder in file name order."""
    spark = lines.sparkSession
    header_df = spark.range(1, numPartitions=1).select(
        F.lit("\n".join(header)).alias("line")
    )
    storage.require_absent(spark, folder)
    header_df.union(lines.orderBy(order_by).select("line")).write.text(folder)
