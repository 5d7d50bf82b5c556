"""The keyed JSON event stream: message envelope, topics and payload decoding.

A message is ``(topic, kafka_partition, kafka_offset, msg_key, payload,
published_at)``. Its position ``(topic, kafka_partition, kafka_offset)``
fixes everything else, so a redelivered message is an exact copy of an
earlier row. Arrival order is ``kafka_offset``, then ``topic``, then
``kafka_partition``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The twelve fields of an event payload, in the order producers write them.
EVENT_FIELDS = (
    "source",
    "source_series_id",
    "date",
    "year",
    "month",
    "value",
    "category",
    "region",
    "units",
    "normalized_series",
    "frequency",
    "ingested_at",
)
# Fields an event must carry (the publish stamp is informational only).
REQUIRED_FIELDS = EVENT_FIELDS[:-1]

# Topic of each publisher's raw events.
TOPIC_BY_SOURCE = {"bls": "prices.raw.bls", "imf": "prices.raw.imf"}
SUBSCRIBED_TOPICS = tuple(sorted(TOPIC_BY_SOURCE.values()))

POSITION = ["topic", "kafka_partition", "kafka_offset"]
ARRIVAL_ORDER = ["kafka_offset", "topic", "kafka_partition"]

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per topic position; redelivered copies collapse into one."""
    return messages.dropDuplicates(POSITION)


def with_payload_fields(messages: DataFrame) -> DataFrame:
    """Add ``is_object`` and the twelve payload fields as text.

    A JSON string gives its unescaped content, untrimmed; a JSON number gives
    text that reads back as the same number; JSON null or a missing field
    gives null. ``is_object`` is false for truncated or otherwise invalid
    JSON and for any JSON value that is not an object.

    The payload is parsed once per message (``json_tuple``). The parser stops behind the
    first object, so payloads with more than one closing brace are looked at again as a
    whole, and the object check parses again if no field was found at all.
    """
    fields = messages.select("*", F.json_tuple("payload", *EVENT_FIELDS).alias(*EVENT_FIELDS))
    any_field = reduce(lambda a, b: a | b, [F.col(f).isNotNull() for f in EVENT_FIELDS])
    payload = F.col("payload")
    # The only item of a list and the only value of an object: nothing can stand before or behind it.
    alone = (F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1) & F.json_object_keys(F.concat(F.lit('{"":'), payload, F.lit("}"))).isNotNull()
    whole = payload.rlike(r"\A[^}]*+\}\s*+\z") | F.coalesce(alone, F.lit(False))
    is_object = F.when(~whole, F.lit(False)).when(any_field, F.lit(True)).otherwise(F.json_object_keys("payload").isNotNull())
    return fields.select(*messages.columns, is_object.alias("is_object"), *EVENT_FIELDS)


def decode_events(messages: DataFrame) -> DataFrame:
    """Distinct messages whose payload is a JSON object, with the fields as text."""
    decoded = with_payload_fields(distinct_messages(messages))
    return decoded.where("is_object").select(
        *POSITION, "published_at", *EVENT_FIELDS
    )


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: tuple[str, ...] = SUBSCRIBED_TOPICS,
    streaming: bool = True,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int = 5_000_000,
) -> DataFrame:
    """Both topics from a Kafka cluster, in the message envelope.

    A micro-batch of a stream takes at most ``max_offsets_per_trigger`` messages.

    Needs the ``spark-sql-kafka`` package on the classpath.
    """
    reader = spark.readStream.option("maxOffsetsPerTrigger", max_offsets_per_trigger) if streaming else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("published_at"),
    )


def write_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Send keyed messages (``topic``, ``msg_key``, ``payload``) to their topics, each partition in its order.

    Needs the ``spark-sql-kafka`` package on the classpath. A retried task may send
    messages again; the ingest drops repeats.
    """
    keyed = messages.select("topic", F.col("msg_key").alias("key"), F.col("payload").alias("value"))
    keyed.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
