"""Channel-by-channel products summed over viewers, without one row per viewer pair.

Rows (viewer, channel index, weight) are grouped by viewer into partitions; each task
turns its viewers into a viewer x channel matrix and emits its partial Gram matrix (one
row per channel pair it saw), and the partials are summed. Output per task is bounded by
the square of the channel list, whatever the number of viewers or a viewer's sessions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most channels a Gram matrix may cover: each task holds one dense n x n accumulator of
# doubles (32 MB at this bound).
MAX_GRAM_CHANNELS = 2_000


def channel_gram(indexed: DataFrame, n: int) -> DataFrame:
    """Sum over viewers of w[a] * w[b] for channel indexes a <= b (0 .. n-1) from rows
    (user_id, ci, w), at most one row per (user_id, ci); pairs summing to 0 are left out."""

    def add_users(acc, pdf):
        users, inv = np.unique(pdf["user_id"].to_numpy(), return_inverse=True)
        mat = np.zeros((len(users), n))
        np.add.at(mat, (inv, pdf["ci"].to_numpy()), pdf["w"].to_numpy())
        acc += mat.T @ mat

    def gram(batches):
        # Rows arrive sorted by viewer; a viewer cut by a batch boundary is carried over
        # so each viewer's whole vector enters one outer product.
        acc = np.zeros((n, n))
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = pdf["user_id"].iat[-1]
            tail = pdf["user_id"] == last
            carry = pdf[tail]
            if (~tail).any():
                add_users(acc, pdf[~tail])
        if carry is not None and len(carry):
            add_users(acc, carry)
        a, b = np.nonzero(np.triu(acc))
        yield pd.DataFrame({"a": a.astype("int32"), "b": b.astype("int32"), "dot": acc[a, b]})

    partial = (
        indexed.select("user_id", "ci", F.col("w").cast("double").alias("w"))
        .repartition("user_id")
        .sortWithinPartitions("user_id")
        .mapInPandas(gram, "a int, b int, dot double")
    )
    return partial.groupBy("a", "b").agg(F.sum("dot").alias("dot"))
