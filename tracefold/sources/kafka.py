"""Topic I/O through Spark's Kafka connector, for deployments that have it on the classpath.

The Kafka data source and Avro functions ship as separate Spark packages
(`spark-sql-kafka-0-10`, `spark-avro`). Where they are installed, these
functions give the same DataFrames the table readers give, so every job runs
unchanged on live topics:

- dump payloads: `payload_seq` is the record offset (one partition per topic
  keeps offsets in arrival order; with several partitions, add the partition to
  the order),
- span and trace records: Avro values framed by a schema registry carry a zero
  byte and a 4-byte schema id before the Avro body, which is stripped before
  `from_avro` and added back after `to_avro`.

Nothing here is imported by the other modules, and nothing runs at import time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Length of the registry frame: magic byte 0 plus a 4-byte big-endian schema id.
REGISTRY_HEADER_BYTES = 5


def _reader(spark: SparkSession, servers: str, topic: str, streaming: bool, starting: str):
    r = spark.readStream if streaming else spark.read
    return (
        r.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )


def read_dump_topic(spark: SparkSession, servers: str, topic: str, streaming: bool = True, starting: str = "earliest") -> DataFrame:
    """The dump topic in the layout of the `span_dumps` table."""
    raw = _reader(spark, servers, topic, streaming, starting).load()
    return raw.select(
        F.col("offset").alias("payload_seq"),
        F.col("key").alias("record_key"),
        F.col("value"),
        F.col("timestamp").alias("received_at"),
    )


def strip_registry_frame(value: Column) -> Column:
    """The Avro body of a registry-framed value."""
    return F.substring(value, REGISTRY_HEADER_BYTES + 1, 1 << 30)


def add_registry_frame(body: Column, schema_id: int) -> Column:
    """A registry-framed value: zero byte, big-endian schema id, Avro body."""
    header = bytes([0]) + schema_id.to_bytes(4, "big")
    return F.concat(F.lit(header), body)


def read_avro_topic(
    spark: SparkSession, servers: str, topic: str, avro_schema_json: str, streaming: bool = True, starting: str = "earliest"
) -> DataFrame:
    """Records of an Avro topic: partition, offset, timestamp and the decoded value.

    `topic_records.span_records` and `trace_records` turn them into the columns that jobs take.
    """
    from pyspark.sql.avro.functions import from_avro

    raw = _reader(spark, servers, topic, streaming, starting).load()
    return raw.select("partition", "offset", "timestamp", from_avro(strip_registry_frame(F.col("value")), avro_schema_json).alias("value"))


def to_topic_records(records: DataFrame, avro_schema_json: str, schema_id: int) -> DataFrame:
    """(key, value) rows for the Kafka sink, with framed Avro values, from those that `topic_records` makes."""
    from pyspark.sql.avro.functions import to_avro

    return records.select("key", add_registry_frame(to_avro("value", avro_schema_json), schema_id).alias("value"))


def write_topic(records: DataFrame, servers: str, topic: str, checkpoint: str):
    """Start a streaming write of (key, value) rows to a topic."""
    return (
        records.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
