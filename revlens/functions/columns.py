"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# Days since 1970-01-01 of 0001-01-01 and 9999-12-31, the range of calendar dates kept.
FIRST_DAY = -719162
LAST_DAY = 2932896

# Star ratings that carry a sentiment score: positive, neutral and negative.
POSITIVE_RATINGS = (4.0, 5.0)
NEUTRAL_RATINGS = (2.0, 3.0)
NEGATIVE_RATINGS = (0.0, 1.0)

# A whole number of epoch seconds written as text: optional sign, then digits,
# and nothing else (``\z`` also refuses a trailing line break).
EPOCH_TEXT_PATTERN = r"^[+-]?[0-9]+\z"

# A helpfulness vote pair: a JSON array of two JSON integers (no leading zeros),
# JSON blanks (space, tab, line feed, carriage return) allowed around each part.
VOTE_PAIR_PATTERN = (
    r"^[ \t\n\r]*\[[ \t\n\r]*(-?(?:0|[1-9][0-9]*))[ \t\n\r]*,"
    r"[ \t\n\r]*(-?(?:0|[1-9][0-9]*))[ \t\n\r]*\][ \t\n\r]*\z"
)

# A JSON list of lists of JSON strings. Possessive repeats keep long texts from
# filling the matcher's stack.
_BLANKS = r"[ \t\n\r]*+"
_TEXT = rf'{_BLANKS}"[^"\\]*+(?:\\.[^"\\]*+)*+"{_BLANKS}'
_PATH = rf"{_BLANKS}\[(?:{_TEXT}(?:,{_TEXT})*+|{_BLANKS})\]{_BLANKS}"
TAXONOMY_PATTERN = rf"^{_BLANKS}\[(?:{_PATH}(?:,{_PATH})*+|{_BLANKS})\]{_BLANKS}\z"

TAXONOMY_TYPE = "array<array<string>>"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(seconds: str | Column) -> Column:
    """Calendar day (UTC) of whole epoch seconds, whatever the session time zone.

    Flooring keeps days before 1970 right, and a time of day never moves the day.
    Values beyond the date range give NULL instead of an error.
    """
    s = _col(seconds).cast("bigint")
    days = F.floor(s / F.lit(SECONDS_PER_DAY))
    in_range = days.between(F.lit(FIRST_DAY), F.lit(LAST_DAY))
    return F.when(in_range, F.date_from_unix_date(days.cast("int")))


def epoch_text_is_valid(text: str | Column) -> Column:
    """True when text is an optional sign followed by digits (no blanks, no fraction)."""
    return F.coalesce(_col(text).rlike(EPOCH_TEXT_PATTERN), F.lit(False))


def utc_day_from_text(text: str | Column) -> Column:
    """UTC day of epoch seconds held as text; NULL unless the text is a plain integer."""
    t = _col(text)
    return F.when(epoch_text_is_valid(t), utc_day(t.try_cast("bigint")))


def review_category(path: str | Column) -> Column:
    """Category of a written-review file: text after the last ``reviews_`` up to ``_5.json``.

    NULL when the path has no ``reviews_`` or no ``_5.json`` follows its last one.
    """
    p = _col(path)
    tail = F.substring_index(p, "reviews_", -1)
    end_at = F.instr(tail, "_5.json")
    return F.when((F.instr(p, "reviews_") > 0) & (end_at > 0), tail.substr(F.lit(1), end_at - 1))


def rating_category(path: str | Column) -> Column:
    """Category of a ratings file: text after the last ``ratings_`` up to the next dot."""
    p = _col(path)
    tail = F.substring_index(p, "ratings_", -1)
    return F.when(F.instr(p, "ratings_") > 0, F.substring_index(tail, ".", 1))


def taxonomy_paths(text: str | Column) -> Column:
    """Parse a taxonomy text into a list of category paths; NULL when it is not one.

    The JSON reader alone would also take single quotes, numbers, nulls and trailing text.
    """
    return F.when(_col(text).rlike(TAXONOMY_PATTERN), F.from_json(_col(text), TAXONOMY_TYPE))


def taxonomy_text(paths: str | Column) -> Column:
    """Compact JSON of the taxonomy with every ``[[`` and ``]]`` removed.

    ``[["a", "b"], ["c"]]`` becomes ``"a","b"],["c"`` and ``[]`` stays ``[]``.
    """
    compact = F.to_json(_col(paths))
    return F.replace(F.replace(compact, F.lit("[["), F.lit("")), F.lit("]]"), F.lit(""))


def vote_pair(helpful: str | Column) -> tuple[Column, Column]:
    """(helpful, total) votes of a ``[h, t]`` pair; both NULL unless it is two integers."""
    h = _col(helpful)
    first = F.regexp_extract(h, VOTE_PAIR_PATTERN, 1).try_cast("int")
    second = F.regexp_extract(h, VOTE_PAIR_PATTERN, 2).try_cast("int")
    both = F.coalesce(h.rlike(VOTE_PAIR_PATTERN), F.lit(False)) & first.isNotNull() & second.isNotNull()
    return F.when(both, first), F.when(both, second)


def to_cents(price: str | Column) -> Column:
    """Money as an exact decimal with two places; NULL for ten billion and more."""
    return _col(price).try_cast("decimal(12,2)")


def sentiment_score(rating: str | Column) -> Column:
    """+1 for 4 or 5 stars, 0 for 2 or 3, -1 for 0 or 1; NULL for anything else."""
    r = _col(rating)
    return (
        F.when(r.isin(*POSITIVE_RATINGS), F.lit(1))
        .when(r.isin(*NEUTRAL_RATINGS), F.lit(0))
        .when(r.isin(*NEGATIVE_RATINGS), F.lit(-1))
    )


def pct(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole as a double; NULL when whole is zero or NULL."""
    return F.try_divide(F.lit(100.0) * _col(part).cast("double"), _col(whole).cast("double"))


def mean_of(total: str | Column, count: str | Column) -> Column:
    """total / count as a double, dividing an exact sum once; NULL for an empty group."""
    return F.try_divide(_col(total).cast("double"), _col(count).cast("double"))


def summary_prefix(summary: str | Column, length: int = 10) -> Column:
    """The first ``length`` characters of a summary, case and blanks untouched."""
    return F.substring(_col(summary), 1, length)
