"""Exact removal of redelivered messages with a state that follows the gaps, not the messages.

The offsets of a topic partition are cut into blocks. The state of a block is one
bit per offset, and a block that has been seen in full shrinks to a mark. As
offsets arrive nearly in order, only the last blocks of a partition hold bits,
however long the stream runs and however late a copy comes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Offsets in a block; its bits take an eighth as many bytes.
BLOCK = 8_192

STATE = "bits binary, missing int"


def _first_ones(key: tuple, messages: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The messages whose place in the block has not been seen before."""
    bits, missing = state.get if state.exists else (bytes(BLOCK // 8), BLOCK)
    if not missing:
        return
    seen = np.unpackbits(np.frombuffer(bits, dtype=np.uint8)).astype(bool)
    for batch in messages:
        place = batch["__place"].to_numpy()
        new = ~seen[place] & ~batch["__place"].duplicated().to_numpy()
        seen[place] = True
        if new.any():
            yield batch[new].drop(columns="__place")
    missing = int(BLOCK - seen.sum())
    state.update((np.packbits(seen).tobytes() if missing else None, missing))


def first_deliveries(stream: DataFrame, log: Sequence[str] = ("topic", "partition"), offset: str = "offset") -> DataFrame:
    """Keep the first message of each offset of a ``log``, with all its columns.

    ``offset`` is never null. Columns may have any type that survives a cast to
    text. The state is kept in the query's checkpoint, spread by log and block.
    """
    # Numbers and times travel as text, since pandas would round whole numbers beside nulls.
    plain = (T.StringType, T.BinaryType)
    times = {f.name for f in stream.schema if isinstance(f.dataType, T.TimestampType)}
    text = lambda f: F.col(f.name) if isinstance(f.dataType, plain) else (F.unix_micros(f.name) if f.name in times else F.col(f.name)).cast("string")
    back = lambda f: F.timestamp_micros(F.col(f.name).cast("long")) if f.name in times else F.col(f.name).cast(f.dataType)
    sent = stream.select(
        *[text(f).alias(f.name) for f in stream.schema],
        *[F.col(c).alias(f"__log{i}") for i, c in enumerate(log)],
        F.floor(F.col(offset) / BLOCK).alias("__block"),
        F.pmod(F.col(offset), F.lit(BLOCK)).cast("int").alias("__place"),
    )
    carried = T.StructType([T.StructField(f.name, f.dataType if isinstance(f.dataType, plain) else T.StringType()) for f in stream.schema])
    names = [f"__log{i}" for i in range(len(log))]
    kept = sent.groupBy(*names, "__block").applyInPandasWithState(
        lambda key, batches, state: (b[carried.names] for b in _first_ones(key, batches, state)), carried, STATE, "append", GroupStateTimeout.NoTimeout
    )
    return kept.select(*[back(f).alias(f.name) for f in stream.schema])
