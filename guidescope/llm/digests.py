"""Digests of texts too long to stand in one row, taken piece by piece."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame


def joined_digests(rows: DataFrame, key: str, piece: str, separator: str) -> DataFrame:
    """(key, sha256): lowercase hexadecimal SHA-256 of every key's pieces, joined by ``separator``.

    The rows of a key must be neighbours in one partition, in the order of the pieces.
    Only the running state of one digest is held, whatever the number of pieces.
    """

    def digest(batches):
        current, state, kind = None, None, None
        for batch in batches:
            kind = batch.schema.field(key).type
            done = []
            for own, text in zip(batch.column(key).to_pylist(), batch.column(piece).to_pylist()):
                if state is not None and own == current:
                    state.update((separator + text).encode())
                    continue
                if state is not None:
                    done.append((current, state.hexdigest()))
                current, state = own, hashlib.sha256(text.encode())
            yield finished(done, kind)
        if state is not None:
            yield finished([(current, state.hexdigest())], kind)

    def finished(done, kind):
        keys, digests = zip(*done) if done else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(digests, pa.string())], [key, "sha256"])

    return rows.select(key, piece).mapInArrow(digest, f"{key} {rows.schema[key].dataType.simpleString()}, sha256 string")
