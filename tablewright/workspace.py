"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import gc
import uuid
from functools import partial
from weakref import WeakSet

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tablewright.session import ensure_checkpoint_folder, run_concurrently

_CHECKPOINTS: WeakSet[DataFrame] = WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors."""
    return ensure_checkpoint_folder(spark).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path in shared storage."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and return it with its lineage truncated.

    DataFrames already checkpointed by this function are returned unchanged, so an operator can safely
    checkpoint any input that it reads twice.
    """
    if df not in _CHECKPOINTS:
        get_shared_folder(df.sparkSession)
        df = df.checkpoint()
        _CHECKPOINTS.add(df)
    return df


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and immediately clean up its shuffle dependencies. Use only the returned DataFrame afterwards.

    Shuffle files otherwise remain until both Python and the JVM have garbage-collected every reference to the
    plan. Shuffles that only fed a broadcast still have to wait for garbage collection.
    """
    checkpointed_df = checkpoint(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def checkpoint_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    spark = dfs[0].sparkSession
    get_shared_folder(spark)
    return run_concurrently(spark, *[partial(checkpoint, df) for df in dfs])


def release_finished_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark promptly cleans up shuffles from the completed phases of a long job."""
    gc.collect()
    spark._jvm.System.gc()
    trim_native_memory(spark)


def trim_native_memory(spark: SparkSession) -> bool:
    """Release the driver JVM's freed native memory to the OS, and return whether the JVM supports this.

    JIT-compiling Spark's planner leaves over 100 MB held by the C allocator, which counts against the container's
    memory limit. This is a one-off equivalent of ``-XX:TrimNativeHeapInterval`` for sessions started without it.
    """
    jvm = spark._jvm
    # Py4J cannot access the MBean server's implementation class, so call the method through the public interface.
    methods = jvm.java.lang.Class.forName(
        "javax.management.MBeanServerConnection"
    ).getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    arguments = spark.sparkContext._gateway.new_array(
        jvm.Object, invoke_method.getParameterCount()
    )
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    try:
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            arguments,
        )
    except Py4JJavaError:
        return False
    return True
