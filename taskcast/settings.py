"""Session settings the jobs are designed for, sized from the input volume.

Apply them when building the session (``SparkSession.builder.config(k, v)``)
or with ``spark.conf.set`` before running the jobs.
"""

from __future__ import annotations

MB = 1024 * 1024


def recommended_settings(
    input_bytes: int,
    cores: int,
    target_partition_bytes: int = 256 * MB,
) -> dict[str, str]:
    """Adaptive execution on, skew handling on, shuffle partitions sized to the data.

    ``input_bytes`` is the size of the task tables read by the largest job;
    shuffle partitions are chosen so one partition holds about
    ``target_partition_bytes`` of shuffled data (adaptive execution coalesces
    them further when filters shrink the data), and never fewer than the cores.
    """
    partitions = max(cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(128 * MB),
        "spark.sql.session.timeZone": "UTC",
    }
