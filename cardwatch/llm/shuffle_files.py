"""Disk space between the steps of an operator."""

import gc

from pyspark.sql import SparkSession


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle and checkpoint files of tables that are no longer referred to.

    Spark does so when the driver's memory is collected, which a driver with little to do may not need for hours.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
