"""An exactly-once micro-batch sink into a warehouse.

Each micro-batch is applied with ``foreachBatch``: the new table version is
written and published in one manifest commit that also records the batch id.
If the job stops after that commit but before the stream's own checkpoint
commit, the batch is replayed on restart -- and skipped, because the manifest
already holds its id.  So no batch is lost or applied twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.warehouse import Warehouse


def batch_key(stream: str) -> str:
    return f"stream.{stream}.last_batch"


def idempotent_batch(wh: Warehouse, stream: str,
                     apply: Callable[[DataFrame, int], tuple[dict[str, str], dict[str, str]]]
                     ) -> Callable[[DataFrame, int], None]:
    """Wrap ``apply(batch, batch_id) -> ({table: version}, {meta: value})`` as a
    foreachBatch function."""
    def run(batch: DataFrame, batch_id: int) -> None:
        wh.refresh()
        last = int(wh.meta(batch_key(stream), "-1"))
        if batch_id <= last:
            return
        tables, meta = apply(batch, batch_id)
        wh.publish(tables, {**meta, batch_key(stream): str(batch_id)})
    return run
