"""Session helpers for the operators: shipping code, limiting Arrow batch size and materialising intermediates."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NullType

from tillworks.session import configure_session, setting
from tillworks.sources.scratch import new_scratch_path
from tillworks.sources.shipping import ship_code

# Tasks allocate several arrays with one entry per input byte, so keep batches well below Spark's 64 MB default.
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", "2m"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"


def prepare(spark: SparkSession) -> SparkSession:
    """Configure a session for Python tasks and ship the package, so executors do not need it installed."""
    if configure_session(spark).conf.get(ARROW_BATCH_BYTES_CONF[0], None) is None:
        spark.conf.set(*ARROW_BATCH_BYTES_CONF)
    # Arrow's default allocator retains freed memory, even in idle workers, so numpy cannot reuse it.
    spark.sparkContext.environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    ship_code(spark)
    return spark


def make_arrow_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF that is evaluated once, however often its result is referenced."""
    prepare(spark)
    # Mark it nondeterministic so the optimiser does not duplicate the call into filters on its result.
    return F.arrow_udf(func, return_type).asNondeterministic()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialise a DataFrame as Parquet in the shared scratch directory and clean up its upstream shuffle files."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    null_type_cols = [field.name for field in df.schema if field.dataType == NullType()]
    typed_df = df.withColumns(dict.fromkeys(null_type_cols, F.lit(None).cast("string")))
    with setting(spark, *SHUFFLE_CLEANUP_CONF):
        typed_df.write.parquet(path, compression="zstd")
    return spark.read.schema(typed_df.schema).parquet(path)


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the smaller side, to prevent a broadcast when both sides grow with the corpus.

    Spark estimates their size from the files on disk, which are many times smaller than the decoded rows.
    """
    return df.hint("shuffle_hash")
