"""Tests for memory usage when computing movie co-occurrence over a shard of users."""

from collections import deque

import numpy as np
import pyarrow as pa

from marquee.kernels import cooccurrence
from tests.memory import measure_peak_bytes, make_user_batches


def test_shard_peak_memory_per_entry_is_bounded():
    num_entries = 1_000_000
    shard = pa.Table.from_batches(make_user_batches(num_entries, "value"))
    batches = shard.append_column(
        "stripe", pa.array(np.zeros(shard.num_rows, np.int32))
    ).to_batches()
    sums = cooccurrence.partial_sums(iter(batches), stripes=50, cosine=False)
    assert measure_peak_bytes(lambda: deque(sums, maxlen=0)) < 35 * num_entries
