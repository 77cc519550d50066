"""Size thresholds used to choose between execution plans. They never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden in the session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in ``spark``, or the default."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a table to broadcast in a join.
BROADCAST_BYTES = Setting("spark.tierfold.broadcastBytes", 64 * 1024 * 1024)

# Maximum row count of a group whose values one task collects in memory.
GROUP_ROWS = Setting("spark.tierfold.groupRows", 100_000)

# Maximum bytes of readings scanned per task. They expand about 20x when sorted.
SCAN_BYTES = Setting("spark.tierfold.scanBytes", 16 * 1024 * 1024)

# Target number of rows per task when repartitioning by group.
TASK_ROWS = Setting("spark.tierfold.taskRows", 2_000_000)

# Row count above which a join key is treated as skewed and split across tasks.
SHARD_ROWS = Setting("spark.tierfold.shardRows", 250_000)
