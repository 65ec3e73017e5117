"""Column expressions reused by the operators.

All but the normal tail are built from Spark's built-in functions, so they
run inside whole-stage code generation with no Python in the row path.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F

SAMPLE_PATTERN = r"^([^_]+)_([^_]+)_([^_]+)$"


def sample_accession(sample: Column | str) -> Column:
    """First ``_`` token of a ``<accession>_<condition>_<replicate>`` name."""
    return F.regexp_extract(F.col(sample) if isinstance(sample, str) else sample, SAMPLE_PATTERN, 1)


def sample_condition(sample: Column | str) -> Column:
    """Second ``_`` token of a sample name, such as ``iPSC`` or ``neuron``."""
    return F.regexp_extract(F.col(sample) if isinstance(sample, str) else sample, SAMPLE_PATTERN, 2)


def sample_replicate(sample: Column | str) -> Column:
    """``rep`` followed by the third ``_`` token of a sample name."""
    col = F.col(sample) if isinstance(sample, str) else sample
    return F.concat(F.lit("rep"), F.regexp_extract(col, SAMPLE_PATTERN, 3))


def reverse_complement(seq: Column) -> Column:
    """Reverse complement of an upper-case DNA string."""
    return F.reverse(F.translate(seq, "ACGT", "TGCA"))


def gtf_attribute(attribute: Column, key: str) -> Column:
    """Quoted value of ``key`` in a GTF attribute string, NULL when the key is absent."""
    value = F.regexp_extract(attribute, rf'(?:^|;)\s*{key}\s+"([^"]*)"', 1)
    has_key = attribute.rlike(rf'(?:^|;)\s*{key}\s+"')
    return F.when(has_key, value)


def gtf_last_value(attribute: Column) -> Column:
    """Last quoted value of a GTF attribute string, whatever its key."""
    return F.regexp_extract(attribute, r'"([^"]*)"[^"]*$', 1)


def _normal_tail_batch(z: pd.Series) -> pd.Series:
    # math.erfc applied elementwise (NumPy itself has no erfc).
    erfc = np.frompyfunc(math.erfc, 1, 1)
    values = z.to_numpy(dtype="float64", na_value=np.nan)
    return pd.Series(0.5 * erfc(values / math.sqrt(2.0)).astype("float64"))


@lru_cache(maxsize=1)
def _normal_tail_udf():
    # Built on first use: a Pandas UDF needs an active Spark context.
    return F.pandas_udf(_normal_tail_batch, "double")


def normal_upper_tail(z: Column) -> Column:
    """Upper tail ``P(Z > z) = erfc(z / sqrt 2) / 2`` of the standard normal; NULL stays NULL.

    Spark has no ``erfc``, so the tail is an Arrow-batched Pandas UDF over
    ``math.erfc``, exact to double precision.  It is applied to aggregated
    statistics (one value per test), never to the count rows.
    """
    return F.when(z.isNotNull(), _normal_tail_udf()(z))
