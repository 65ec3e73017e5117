"""Small helpers for columns of whole texts inside Python tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def text_groups(texts: Iterable[str | None], chars: int) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``chars`` characters; None becomes the empty text.

    A longer text stands in a list of its own, whole.
    """
    group, total = [], 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if group and total + len(text) > chars:
            yield group
            group, total = [], 0
        group.append(text)
        total += len(text)
    if group:
        yield group


def sized_parts(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch, cut where another ``size`` bytes of a text column are full."""
    full = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // size
    cuts = np.flatnonzero(np.diff(full)) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(full)]):
        if end > start:
            yield batch.slice(start, end - start)


def sorted_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Whole groups of equal keys from batches in which their rows are adjacent."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        new = (batch[keys] != batch[keys].shift()).any(axis=1).to_numpy().nonzero()[0].tolist()
        if held and tuple(held[-1][keys].iloc[-1]) == tuple(batch[keys].iloc[0]):
            new = new[1:]
        for start, end in zip([0, *new] if not new or new[0] else new, [*(new if not new or new[0] else new[1:]), len(batch)]):
            if held and start in new:
                group = pd.concat(held) if len(held) > 1 else held[0]
                yield tuple(group[keys].iloc[0]), group
                held = []
            held.append(batch.iloc[start:end])
    if held:
        group = pd.concat(held) if len(held) > 1 else held[0]
        yield tuple(group[keys].iloc[0]), group
