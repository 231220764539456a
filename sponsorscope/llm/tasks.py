"""Session setup for tasks that process full texts in Python workers."""

from pyspark.sql import SparkSession

from sponsorscope.storage.shipping import ship_package

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_python_workers(spark: SparkSession) -> None:
    """Ship the package to executors and set a small Arrow batch size, unless one is already configured.

    Several copies of a batch are held off-heap, so Spark's default uses hundreds of megabytes per task.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 4 << 20)
