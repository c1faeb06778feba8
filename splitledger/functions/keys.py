"""Hash keys over columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text standing in for a NULL part of a hash key, as the usual surrogate-key
# convention writes it, so that keys stay comparable with warehouse-built ones.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-hex MD5 of the parts cast to text, joined by ``-``; NULL parts use a sentinel."""
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_KEY_PART))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))
