"""Peaks of vibration channels against a plain transform, and the stream across a stop and a failure."""

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.plans import spectra


def plain_peaks(rows):
    """Per message and channel of valid messages, by the defining sum."""
    n, k = np.arange(1024), np.arange(1, 512)
    waves = np.exp(-2j * np.pi * np.outer(k, n) / 1024)
    found = {}
    for row in rows:
        try:
            message = json.loads(bytes(row.value).decode())
            channels = message["channel"]
        except (ValueError, KeyError):
            continue
        if len(channels) == 24 and all(len(c["waveform_data"]) == 1024 for c in channels.values()):
            for name, channel in channels.items():
                x = np.array(channel["waveform_data"], float)
                a = np.abs(waves @ x) * 2 / 1024
                flat = a.max() <= 1e-9 * np.abs(x).max()
                peak = None if flat else int(k[a >= a.max() * (1 - 1e-9)][0])
                found[row.topic, row.partition, row.offset, name] = (message["header"]["time"], peak, 0.0 if flat else a.max())
    return found


def check(frame, want):
    got = {(r.source_topic, r.source_partition, r.source_offset, r.channel_id): r for r in frame.collect()}
    assert frame.count() == len(got) and got.keys() == want.keys()
    for key, (time, peak, amplitude) in want.items():
        assert (got[key].msg_time, got[key].peak_k) == (time, peak)
        assert got[key].peak_amplitude == pytest.approx(amplitude, rel=1e-9)


def test_constant_and_tied_waveforms(spark):
    n = np.arange(1024)
    waves = [np.full(1024, 7), np.zeros(1024), (1000 * np.cos(2 * np.pi * 5 * n / 1024)).round(), np.where(n == 0, 1000, 0)]
    df = spark.createDataFrame([(i, w.astype(int).tolist()) for i, w in enumerate(waves)], "i int, w array<int>")
    rows = df.select("i", spectra.strongest_frequency(F.col("w")).alias("p")).orderBy("i").collect()
    assert [r.p.peak_k for r in rows] == [None, None, 5, 1]
    assert [round(r.p.peak_amplitude, 1) for r in rows] == [0.0, 0.0, 1000.0, 2.0]
