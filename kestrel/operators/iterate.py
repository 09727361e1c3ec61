"""Driver loops for iterative algorithms, with lineage cut through the shared checkpoint folder."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from kestrel.session import checkpoint_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the session's checkpoint folder and return a DataFrame over it.

    A reliable checkpoint survives the loss of the executors that computed it, and the
    returned plan no longer grows with the number of rounds.  The frame is persisted first,
    so writing the checkpoint reads the computed blocks instead of computing them again.
    """
    checkpoint_root(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = held.checkpoint(eager=True)
    held.unpersist(blocking=False)
    return out
