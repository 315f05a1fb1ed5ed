"""Java ``String.hashCode`` as a Spark column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_string_hash(text: Column) -> Column:
    """``s[0]*31^(n-1) + ... + s[n-1]`` over UTF-16 code units with 32-bit
    signed wrap-around, as Java computes it.

    The text is encoded as UTF-16BE; each pair of bytes is one code unit, so
    characters outside the Basic Multilingual Plane contribute their two
    surrogates exactly as in Java.  The fold keeps the running value in
    ``[0, 2^32)`` and the result is mapped to the signed range at the end.
    """
    units = F.hex(F.encode(text, "UTF-16BE"))
    n_units = F.length(units) / 4
    folded = F.aggregate(
        F.sequence(F.lit(0), (n_units - 1).cast("int")),
        F.lit(0).cast("bigint"),
        lambda h, i: F.pmod(
            h * 31 + F.conv(F.substring(units, (i * 4 + 1).cast("int"), 4), 16, 10).cast("bigint"),
            F.lit(4294967296).cast("bigint"),
        ),
    )
    folded = F.when(n_units == 0, F.lit(0).cast("bigint")).otherwise(folded)
    return F.when(folded >= 2147483648, folded - 4294967296).otherwise(folded).cast("int")
