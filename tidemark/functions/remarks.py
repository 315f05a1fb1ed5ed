"""Share remarks such as ``"A 50%, B 33%, 其他 17%"``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# label used for the remainder entry of a share remark ("other")
OTHER_LABEL = "其他"


def share_remark(parts: Column, total: Column, top: int = 2, other_label: str = OTHER_LABEL) -> Column:
    """Format the largest shares of a group.

    ``parts`` is an array of ``struct(label, n)`` holding each label's count
    once; ``total`` the group's count.  Labels are ordered by ``n``
    descending, ties by label ascending.  The first ``top`` appear as
    ``label P%`` with ``P = floor(100 * n / total)``; when there are more
    labels, a last entry ``other_label R%`` carries ``R = 100 - sum(P)``.
    Percentages are integer arithmetic, so no rounding drift occurs.
    """
    ordered = F.array_sort(
        parts,
        lambda a, b: F.when(a["n"] > b["n"], -1)
        .when(a["n"] < b["n"], 1)
        .when(a["label"] < b["label"], -1)
        .when(a["label"] > b["label"], 1)
        .otherwise(0),
    )
    head = F.slice(ordered, 1, top)
    pct = F.transform(head, lambda p: F.struct(p["label"].alias("label"), F.floor(p["n"] * 100 / total).alias("pct")))
    shown = F.transform(pct, lambda p: F.concat(p["label"], F.lit(" "), p["pct"].cast("string"), F.lit("%")))
    rest = F.lit(100) - F.aggregate(pct, F.lit(0).cast("bigint"), lambda acc, p: acc + p["pct"])
    other = F.concat(F.lit(other_label + " "), rest.cast("string"), F.lit("%"))
    entries = F.when(F.size(parts) > top, F.concat(shown, F.array(other))).otherwise(shown)
    return F.array_join(entries, ", ")
