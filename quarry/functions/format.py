"""Number formatting that follows Python's rules exactly."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def _fixed4(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if pd.isna(v) else format(float(v), ".4f"))


def score_text(score) -> Column:
    """A score with exactly four decimals, rounded half-to-even on its exact binary value.

    Java's `%.4f` and Spark's `bround` round the shortest decimal form instead
    (0.03125 gives 0.0313), so this small Arrow-batched helper uses Python's
    correctly rounded formatting; it only ever sees the few rows of a top-k.
    """
    score = F.col(score) if isinstance(score, str) else score
    return _fixed4(score)
