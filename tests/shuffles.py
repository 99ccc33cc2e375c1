"""Helpers for reading Spark shuffle metrics."""


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written so far by tasks in this local session."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()
