"""Course fees of each institute beside those of the rest of the platform."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewise.functions.ranking import position_within
from feewise.functions.text import strip


def course_price_comparison(students: DataFrame) -> DataFrame:
    """Per institute and course: its median fee and the median of the other institutes' median fees.

    Students without a course or with no positive fee are left out. Each other institute counts once,
    whatever its size, and an institute's own fees never change its market fee.

    The medians of a course are ranked once. Without the institute at rank r, the k-th value is
    the one at rank k, or at k + 1 from r on, so the three values in the middle serve every institute.
    """
    course = F.upper(strip("course"))
    own = students.where((F.col("total_fees") > 0) & (course != "")).groupBy("tenant", course.alias("course")).agg(
        F.count(F.lit(1)).alias("students"), F.median("total_fees").alias("median_fee"))
    ranked = position_within(own, ["course"], [F.col("median_fee"), F.col("tenant")], "rank")
    sizes = ranked.groupBy("course").agg((F.count(F.lit(1)) - 1).alias("other_institutes"))
    # The two middle ranks among the others; they are the same rank if their number is odd.
    low, high = F.expr("(other_institutes + 1) div 2"), F.expr("other_institutes div 2 + 1")
    at = {"at_low": low, "after_low": low + 1, "at_high": high, "after_high": high + 1}
    middle = ranked.join(sizes, "course").groupBy("course", "other_institutes").agg(
        *[F.max(F.when(F.col("rank") == place, F.col("median_fee"))).alias(name) for name, place in at.items()])
    fee_low = F.when(F.col("rank") <= low, F.col("after_low")).otherwise(F.col("at_low"))
    fee_high = F.when(F.col("rank") <= high, F.col("after_high")).otherwise(F.col("at_high"))
    market = F.when(F.col("other_institutes") > 0, (fee_low + fee_high) / 2)
    return ranked.join(middle, "course").withColumn("market_fee", market).select(
        "tenant", "course", "students", "median_fee", "other_institutes", "market_fee",
        (F.col("median_fee") / F.col("market_fee")).alias("price_ratio"))
