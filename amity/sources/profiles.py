"""Profile text: ten comma-separated fields to one typed, current profile per user.

Fields: user_id, name, last_name, street, city, state, zip, country, username,
date of birth as month/day/year.  There is no quoting, so a comma inside a
field changes the field count and the line is rejected.  Trailing empty
fields are ignored before counting, as a line-splitting reader would.

Rejections carry the first reason that applies: ``blank``, ``field_count``,
``bad_user_id``.  When kept lines share a user id, the line with the greatest
``file_name`` and then the greatest ``line_no`` is the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.functions import is_blank, parse_dob, parse_id, strip_trailing

PROFILE_FIELDS = ("name", "last_name", "street", "city", "state", "zip", "country", "username")
PROFILE_COLUMNS = ("user_id",) + PROFILE_FIELDS + ("dob",)
REJECTION_REASONS = ("blank", "field_count", "bad_user_id")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed fields and ``reason`` (NULL for kept lines)."""
    fields = F.split(strip_trailing("line", ","), ",", -1)
    user_id = parse_id(F.get(fields, 0))
    reason = (
        F.when(is_blank("line"), F.lit("blank"))
        .when(F.size(fields) != 10, F.lit("field_count"))
        .when(user_id.isNull(), F.lit("bad_user_id"))
    )
    cols = [F.get(fields, i + 1).alias(name) for i, name in enumerate(PROFILE_FIELDS)]
    return lines.select(
        "file_name", "line_no", user_id.alias("user_id"), *cols,
        F.get(fields, 9).alias("dob_text"),
        reason.alias("reason"),
    )


def kept_lines(lines: DataFrame) -> DataFrame:
    """Readable lines with ``dob`` parsed."""
    return (classify_lines(lines)
            .where(F.col("reason").isNull())
            .withColumn("dob", parse_dob("dob_text"))
            .drop("reason"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    return (classify_lines(lines)
            .where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason"))


def last_per_user(kept: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per user: the kept line with the greatest (file_name, line_no).

    ``max_by`` is a partial aggregate, so each map task keeps one candidate
    per user before the shuffle.
    """
    payload = [c for c in PROFILE_COLUMNS if c != "user_id"] + list(extra)
    best = F.max_by(F.struct(*payload), F.struct("file_name", "line_no"))
    return (kept.groupBy("user_id").agg(best.alias("p"))
            .select("user_id", *[F.col("p." + c).alias(c) for c in payload]))


def current_profiles(lines: DataFrame) -> DataFrame:
    """``user_id, name, last_name, street, city, state, zip, country, username, dob``."""
    return last_per_user(kept_lines(lines))
