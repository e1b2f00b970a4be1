"""Topic sources and sinks: Kafka when a broker is named, files of the same layout otherwise.

Both paths produce and accept the columns of Spark's Kafka connector
(``key, value, topic, partition, offset, timestamp`` on read; ``key, value,
topic`` on write), so every job above them is the same either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow import schemas


def kafka_source_options(servers: str, topic: str, group_prefix: str | None = None,
                         starting_offsets: str = "earliest",
                         max_offsets_per_trigger: int | None = None,
                         fail_on_data_loss: bool = True) -> dict[str, str]:
    """Options for ``format("kafka")`` reads of one topic; by default lost offsets end the read.

    Every query gets a consumer group of its own, named with ``group_prefix``: queries that share a group would
    each read only a part of the topic.
    """
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if group_prefix:
        options["groupIdPrefix"] = group_prefix
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def kafka_sink_options(servers: str, topic: str) -> dict[str, str]:
    """Options for ``format("kafka")`` writes to one topic."""
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def read_topic(spark: SparkSession, *, path: str | None = None, servers: str | None = None,
               topic: str | None = None, group_prefix: str | None = None,
               starting_offsets: str = "earliest", since_ms: int | None = None) -> DataFrame:
    """Batch read of a topic: from Kafka when ``servers`` is given, else stored records.

    ``since_ms`` reads only Kafka records sent at or after that epoch time.
    """
    if servers:
        options = kafka_source_options(servers, topic, group_prefix, starting_offsets)
        if since_ms is not None:
            options["startingTimestamp"] = str(since_ms)
        return spark.read.format("kafka").options(**options).load()
    return spark.read.schema(schemas.TOPIC_RECORDS).parquet(path)


def stream_topic(spark: SparkSession, *, path: str | None = None, servers: str | None = None,
                 topic: str | None = None, group_prefix: str | None = None,
                 starting_offsets: str = "earliest",
                 max_per_trigger: int | None = None, headers: bool = False) -> DataFrame:
    """Streaming read of a topic, with the records' headers if asked for; stored record files stand in where
    no broker exists."""
    if servers:
        return (spark.readStream.format("kafka").option("includeHeaders", str(headers).lower())
                .options(**kafka_source_options(servers, topic, group_prefix, starting_offsets,
                                                max_per_trigger))
                .load())
    reader = spark.readStream.schema(schemas.TOPIC_RECORDS)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.parquet(path)


def write_records(records: DataFrame, *, path: str | None = None, servers: str | None = None,
                  topic: str | None = None) -> None:
    """Batch write of (key, value, topic) records to Kafka, or append to a record folder."""
    if servers:
        records.write.format("kafka").options(**kafka_sink_options(servers, topic)).save()
    else:
        records.write.mode("append").parquet(path)


def value_text(records: DataFrame) -> DataFrame:
    """partition, offset and the value decoded from UTF-8 bytes to text."""
    return records.select("partition", "offset", F.col("value").cast("string").alias("value"))
