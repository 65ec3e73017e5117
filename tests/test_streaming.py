"""The call-file stream: resumes from its checkpoint without losing or repeating lines."""

from __future__ import annotations

import os
import tempfile

from guidescope.operators.guides import filter_guide_calls
from guidescope.streaming.guide_calls import CALL_SCHEMA, ingest_guide_calls, read_ingested

from conftest import assert_same_rows


def _calls(spark, rows):
    return spark.createDataFrame(rows, CALL_SCHEMA)


def test_stream_resumes_without_loss_or_repeats(spark):
    root = tempfile.mkdtemp(prefix="calls-stream-")
    incoming, table, checkpoint = (os.path.join(root, p) for p in ("incoming", "table", "checkpoint"))
    # Made-up call lines: a repeated line, a NULL count, low counts and an unprocessed read.
    first = [("s1", 1, "AAAC-1", "ACGTACGTAC", 150, 5), ("s1", 2, "AAAC-1", "ACGTACGTAC", 150, 5),
             ("s1", 3, "AAAG-1", "unprocessed", 900, 9), ("s1", 4, "AAAT-1", "TTGCA", None, 4)]
    second = [("s2", 1, "AAAC-1", "GGGCCC", 99, 5), ("s2", 2, "AAAC-1", "GGGCCC", 500, 2),
              ("s2", 3, "CCCA-1", "GGGCCC", 500, 3)]
    _calls(spark, first).coalesce(1).write.parquet(os.path.join(incoming, "batch1"))
    got = ingest_guide_calls(spark, incoming, table, checkpoint, file_glob="*.parquet")
    assert_same_rows([tuple(r) for r in got.collect()],
                     [tuple(r) for r in filter_guide_calls(_calls(spark, first)).collect()])

    # A new file arrives; the restarted stream picks up only the new lines.
    _calls(spark, second).coalesce(1).write.parquet(os.path.join(incoming, "batch2"))
    ingest_guide_calls(spark, incoming, table, checkpoint, file_glob="*.parquet")
    # Running again with nothing new changes nothing.
    ingest_guide_calls(spark, incoming, table, checkpoint, file_glob="*.parquet")
    want = filter_guide_calls(_calls(spark, first + second))
    assert_same_rows([tuple(r) for r in read_ingested(spark, table).collect()], [tuple(r) for r in want.collect()])
