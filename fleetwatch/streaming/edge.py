"""Publishing edge reading messages as probes arrive.

Probes are read as a stream and joined with the static registry (a
stream-static join) to find each gateway's active pin and its sensor uuid.
Copies of a probe (same probe_id) are published once.  Each micro-batch goes
to the edge topic; when no broker is available the file transport keeps one
folder per batch id, so a replayed batch overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.payloads import encode_edge_reading
from ..operators.registry import active_pins
from ..sources.tables import stream_path

PROBE_SCHEMA = ("probe_id bigint, gateway_id bigint, cycle_no bigint, pin int, "
                "probe_time timestamp_ntz, received_time timestamp_ntz, scan_ok boolean, "
                "read_ok boolean, temperature double, humidity double")
EDGE_TOPIC = "edge.readings"


def read_probe_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PROBE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_path(path))


def edge_message_stream(probes: DataFrame, registry: DataFrame) -> DataFrame:
    """(probe_id, value) for every active-pin probe, once per probe_id."""
    ap = (active_pins(registry).where(F.col("active_pin") > 0)
          .select("gateway_id", F.col("active_pin").alias("pin")))
    static = ap.join(registry.select("gateway_id", "pin", "uuid"), ["gateway_id", "pin"], "left")
    on_pin = probes.dropDuplicates(["probe_id"]).join(static, ["gateway_id", "pin"])
    return on_pin.select("probe_id", encode_edge_reading("uuid", "probe_time", "read_ok",
                                                         "temperature", "humidity").alias("value"))


def topic_file_sink(path: str, topic: str = EDGE_TOPIC):
    """foreachBatch sink: the batch's records under ``path/batch_id=<id>``, replay-safe."""

    def write(batch: DataFrame, batch_id: int) -> None:
        records = batch.select("probe_id", F.lit(topic).alias("topic"),
                               F.lit(None).cast("binary").alias("key"),
                               F.encode("value", "UTF-8").alias("value"))
        records.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write
