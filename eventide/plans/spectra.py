"""The strongest frequency of every vibration channel, from one topic to another as a stream."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.plans.telemetry import N_SAMPLES, parse_messages
from eventide.session import work_dir
from eventide.sources import topic

FINDINGS = "unit-vibration-peaks"
FINDING = ("source_topic string, source_partition int, source_offset long, channel_id string, plant_code int, "
           "set_code int, msg_time long, peak_k int, peak_amplitude double")
FINDING_KEY = ["source_topic", "source_partition", "source_offset", "channel_id"]
EQUAL = 1e-9   # relative difference below which two amplitudes count as equal


def strongest_frequency(waveform: Column) -> Column:
    """The number of cycles (1 to 511) with the largest amplitude in a waveform of 1,024 samples, and that
    amplitude; the smallest of several equal ones. A constant waveform has none, and amplitude 0."""

    @F.arrow_udf("struct<peak_k int, peak_amplitude double>")
    def peaks(waveforms: pa.Array) -> pa.Array:
        import numpy as np

        samples = waveforms.flatten().fill_null(0).to_numpy(zero_copy_only=False).reshape(-1, N_SAMPLES).astype(float)
        amplitudes = np.abs(np.fft.rfft(samples, axis=1)[:, 1:N_SAMPLES // 2]) * 2 / N_SAMPLES
        largest = amplitudes.max(axis=1, initial=0)
        first = (amplitudes >= largest[:, None] * (1 - EQUAL)).argmax(axis=1) + 1
        flat = largest <= EQUAL * np.abs(samples).max(axis=1, initial=0)
        return pa.StructArray.from_arrays(
            [pa.array(first, pa.int32(), mask=flat), pa.array(np.where(flat, 0.0, largest), pa.float64())], ["peak_k", "peak_amplitude"],
        )

    return peaks(waveform)


def findings(messages: DataFrame) -> DataFrame:
    """One message per channel of each valid telemetry message, keyed by the unit it is from."""
    channels = parse_messages(messages).where("reason IS NULL").select(
        F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.col("m.header.plant_code").alias("plant_code"), F.col("m.header.set_code").alias("set_code"),
        F.col("m.header.time").alias("msg_time"), F.explode("m.channel").alias("channel_id", "c"),
    )
    found = channels.withColumn("peak", strongest_frequency(F.col("c.waveform_data"))).select("*", "peak.*").drop("c", "peak")
    return topic.as_messages(found, FINDINGS, F.to_json(F.struct(*found.columns)), F.concat_ws("-", "plant_code", "set_code"))


def publish_spectra(messages: DataFrame, folder: str, publish: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start publishing the findings of a stream of telemetry messages; the query ends when it has taken
    all that is there. Started again with the same ``folder``, it goes on where it stopped.

    ``publish`` takes a micro-batch of messages and its number, for instance to send them to a broker;
    by default they go to the topic folder ``folder/topic``. A repeated micro-batch replaces its files
    there; a broker gets it once more, and readers tell the copies by their source position.
    """
    send = publish or (lambda batch, number: topic.write_topic_batch(batch, f"{folder}/topic", number))
    return (
        messages.writeStream.foreachBatch(lambda batch, number: send(findings(batch), number))
        .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    )


def read_findings(messages: DataFrame) -> DataFrame:
    """Published findings, each once."""
    parsed = messages.select(F.from_json(F.col("value").cast("string"), FINDING).alias("found"))
    return parsed.select("found.*").dropDuplicates(FINDING_KEY)


def telemetry_spectrum_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The strongest frequency of every channel of every valid message, read as a stream from the telemetry
    topic's earliest message on and published to another topic."""
    folder = folder or work_dir(spark, "telemetry_spectra")
    # A pattern, which a stream takes for a single file as well as for a folder of them.
    messages = topic.stream_topic_files(spark, f"{root.rstrip('/')}/telemetry_topic.parque[t]", files_per_trigger=100)
    publish_spectra(messages, folder).awaitTermination()
    return read_findings(topic.read_topic_batches(spark, f"{folder}/topic"))
