"""A stream runner with exactly-once micro-batch processing."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from carelens.sources.layer import Layer

_log = logging.getLogger(__name__)


def run_stream(
    stream_df: DataFrame,
    name: str,
    open_layer: Callable[[], Layer],
    apply_batch: Callable[[Layer, DataFrame], None],
    every: str | None = None,
    publish: Callable[[Layer], None] = Layer.publish,
) -> None:
    """Run `apply_batch` on a stream until the backlog is processed, or at a trigger interval such as '5 minutes'.

    Spark's checkpoint, stored in the layer, records the files of each batch, and the last batch may be
    replayed after a failure. The batch ID is published in the same release as the batch's tables, so a
    replay is either skipped or starts from the same state as the failed attempt. A skipped batch is
    still republished, in case the failure occurred before the catalog views were updated.
    """
    batch_id_key = f"stream:{name}"

    def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        layer = open_layer()
        last_batch_id = int(layer.notes.get(batch_id_key, -1))
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"The checkpoint of {name} is at batch {batch_id}, but its tables are at {last_batch_id}."
            )
        if batch_id == last_batch_id:
            _log.info(
                "Stream %s skips batch %d, which was already applied.", name, batch_id
            )
        else:
            apply_batch(layer, batch_df)
            layer.notes[batch_id_key] = batch_id
        publish(layer)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_path = f"{open_layer().path}/_streams/{name}"
    query = (
        stream_df.writeStream.foreachBatch(apply_batch_once)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint_path)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
