"""Parquet file stream sources, and replay of stored tables through them."""

from collections import deque
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierfold.frames import aggregate, with_columns, rebind_to_session
from tierfold.functions.time import epoch_micros, from_epoch_micros
from tierfold.session import (
    RECOMMENDED_CONFIG,
    STATE_STORE_PROVIDER_KEY,
    create_scan_session,
)
from tierfold.sources.files import Folder
from tierfold.workspace import new_folder_path

CUT_ACCURACY = 100

# Split the replay data into enough files for the whole cluster to read each delivery in parallel.
FILES_PER_CORE = 8
LEAST_FILE_ROWS = 50_000

# A task writes up to this many deliveries concurrently before falling back to sorting its rows.
OPEN_DELIVERIES = 16
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
RECORDED_BYTES_PER_PARTITION = 4 * 1024 * 1024
MOST_PARTITIONS_PER_CORE = 4

StreamingJob = Callable[[DataFrame], StreamingQuery]


def read_feed(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder`` or its subfolders.

    A producer stages each poll's files elsewhere and moves their folder here atomically,
    so that all of the poll's rows land in the same micro-batch.
    """
    return spark.readStream.schema(schema).parquet(folder, recursiveFileLookup=True)


class Replay:
    """Replays a stored table through streaming jobs, one delivery per micro-batch.

    Use this to reprocess a recorded feed or to test a service on real data before deployment.
    ``delivery`` is an integer SQL expression that assigns rows to deliveries, which are replayed in
    ascending order. Each is written in parallel up front, so replaying it only moves its folder.
    Streaming state is kept on disk unless the caller's session configures a state store provider.
    """

    def __init__(self, rows: DataFrame, delivery: str) -> None:
        spark = rows.sparkSession
        session = create_scan_session(spark)
        session.conf.set(
            STATE_STORE_PROVIDER_KEY,
            spark.conf.get(
                STATE_STORE_PROVIDER_KEY, RECOMMENDED_CONFIG[STATE_STORE_PROVIDER_KEY]
            ),
        )
        session.conf.set(OPEN_FILES, OPEN_DELIVERIES)
        self._folder = Folder(spark, new_folder_path(spark, "replay"))
        rows_per_file = max(
            LEAST_FILE_ROWS,
            rows.count() // (FILES_PER_CORE * spark.sparkContext.defaultParallelism),
        )
        writer = rebind_to_session(
            session, with_columns(rows, delivery=delivery)
        ).write.option("maxRecordsPerFile", rows_per_file)
        writer.partitionBy("delivery").parquet(self._folder.path("recorded"))
        self._pending = deque(
            sorted(map(int, self._folder.partition_values("recorded", "delivery")))
        )
        self._folder.make("feed")
        session.conf.set(
            SHUFFLE_PARTITIONS,
            _choose_state_partition_count(spark, self._folder.size()),
        )
        self.stream = read_feed(session, self._folder.path("feed"), rows.schema)

    @classmethod
    def by_poll(cls, arrivals: DataFrame) -> "Replay":
        """Create a replay of a recorded feed in arrival order, with one delivery per poll."""
        return cls(arrivals, "poll")

    @classmethod
    def in_time_order(cls, readings: DataFrame, deliveries: int = 3) -> "Replay":
        """Create a replay that splits readings into similarly sized deliveries in event-time order."""
        fractions = ", ".join(
            f"{step / deliveries}D" for step in range(1, deliveries + 1)
        )
        percentiles_expr = (
            f"percentile_approx(datetime, array({fractions}), {CUT_ACCURACY})"
        )
        boundaries = aggregate(
            readings,
            [],
            cuts=f"transform({percentiles_expr}, time -> {epoch_micros('time')})",
        ).first()["cuts"]
        boundary_flags = (
            f"IF(datetime > {from_epoch_micros(f'{boundary}L')}, 1, 0)"
            for boundary in boundaries or []
        )
        return cls(readings, " + ".join(["0", *boundary_flags]))

    @property
    def remaining(self) -> int:
        """The number of deliveries not yet replayed."""
        return len(self._pending)

    def play(self, *jobs: StreamingJob, deliveries: int | None = None) -> None:
        """Start ``jobs`` on the stream, replay the next ``deliveries`` (all by default), then stop the jobs."""
        with ExitStack() as stack:
            queries = []
            for job in jobs:
                queries.append(job(self.stream))
                stack.callback(queries[-1].stop)
            for _ in range(self.remaining if deliveries is None else deliveries):
                delivery_id = self._pending.popleft()
                self._folder.move(
                    f"recorded/delivery={delivery_id}", f"feed/{delivery_id}"
                )
                for query in queries:
                    query.processAllAvailable()


def _choose_state_partition_count(spark: SparkSession, recorded_bytes: int) -> int:
    """Choose a state partition count suited to the cluster size and the volume of replay data.

    The count is fixed when a stream starts, and every partition is saved in every micro-batch. Each
    task also reports a metric for every partition, so metrics overhead grows quadratically with the count.
    """
    cores = spark.sparkContext.defaultParallelism
    target_partitions = max(cores, recorded_bytes // RECORDED_BYTES_PER_PARTITION)
    return min(
        target_partitions,
        MOST_PARTITIONS_PER_CORE * cores,
        int(spark.conf.get(SHUFFLE_PARTITIONS)),
    )
