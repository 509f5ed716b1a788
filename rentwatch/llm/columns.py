"""Small helpers the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwatch.llm.components import ready_for_checkpoints

MAX_SENT_IDS = 2_000_000  # about 50 MB in each executor
TEXTS_AT_ONCE = 512
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Send whole texts to Python in batches of TEXTS_AT_ONCE rows at most, for the rest of the session."""
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= TEXTS_AT_ONCE:
        spark.conf.set(BATCH_ROWS, str(TEXTS_AT_ONCE))


def join_by_id(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join whole texts with a table of doc_id (unique) and at most a flag.

    The ids are counted first: up to MAX_SENT_IDS of them go to the texts,
    which then stay where they are; more ids meet the texts in a shuffle.
    """
    ready_for_checkpoints(documents.sparkSession)
    ids = ids.checkpoint()
    return documents.join(F.broadcast(ids) if ids.count() <= MAX_SENT_IDS else ids, "doc_id", how)


def per_text(setup: Callable[[], Callable[[list], pa.Array]], returns: str):
    """A Spark column function that works on lists of texts.

    ``setup`` runs once per task and returns the function applied to each
    list; a null text reaches it as an empty one. Lists are short, to keep a
    task's memory small.
    """
    use_small_batches(SparkSession.active())

    @F.arrow_udf(returns)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = setup()
        for batch in batches:
            yield work(["" if text is None else text for text in batch.to_pylist()])

    return apply
