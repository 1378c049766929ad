"""Size thresholds that tune execution plans without affecting results.

Each is read from the session config, so it can be set with ``--conf`` like any Spark setting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark configuration setting with a default value."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Keys with more rows than this are split across multiple tasks before sorting.
HOT_KEY_ROWS = IntSetting("spark.strongroom.hotKeyRows", 100_000)

# Approximate number of rows from each link that a bridge joins per hub row and task.
BRIDGE_TILE_ROWS = IntSetting("spark.strongroom.bridgeTileRows", 1_000)

# Stored tables larger than this are pre-filtered by the incoming keys before the shuffle.
LARGE_TABLE_BYTES = IntSetting("spark.strongroom.largeTableBytes", 256 * 2**20)

# Maximum number of incoming keys to broadcast for that pre-filter or for a merge.
BROADCAST_KEYS = IntSetting("spark.strongroom.broadcastKeys", 2_000_000)

# Target bucket size in bytes for appended tables.
BUCKET_BYTES = IntSetting("spark.strongroom.bucketBytes", 128 * 2**20)

# Approximate maximum rows per entity bucket. Each bucket is sorted in memory by a single task.
BUCKET_ROWS = IntSetting("spark.strongroom.bucketRows", 2**20)

# Approximate maximum IDs per partition when a merged table is created. Small tables use fewer.
IDS_PER_PARTITION = IntSetting("spark.strongroom.idsPerPartition", 2**21)

# Graph contraction stops once at most this many edges remain.
REMAINING_EDGES = IntSetting("spark.strongroom.remainingEdges", 200_000)

# Maximum input bytes per micro-batch, which limits reprocessing after a restart.
BATCH_BYTES = IntSetting("spark.strongroom.batchBytes", 2**40)
