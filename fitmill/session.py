"""Spark session setup for the CLI. Library code works with any session."""

import socket

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Python tasks start faster over Unix sockets than over TCP, which matters when training runs thousands of short jobs.
# Local mode only: socket paths have a length limit that cluster temp directories often exceed.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.unix.domain.socket.dir": "/tmp",
}
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; ``master`` defaults to the one passed to ``spark-submit``."""
    local_settings = (
        LOCAL_SETTINGS
        if (master or "").startswith("local") and hasattr(socket, "AF_UNIX")
        else {}
    )
    builder = SparkSession.builder.appName("fitmill").config(
        map=SESSION_SETTINGS | local_settings | (settings or {})
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    if not spark.sparkContext.master.startswith(
        "local"
    ) and not spark.sparkContext.getConf().contains(STATE_STORE_PROVIDER_KEY):
        # The streaming jobs keep every id they have seen in state, which outgrows the heap on a cluster.
        spark.conf.set(
            STATE_STORE_PROVIDER_KEY,
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    return spark
