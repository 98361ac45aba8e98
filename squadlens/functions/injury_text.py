"""Column expressions for scraped injury text: seasons, dates, durations, classes, names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Injury categories and the lower-case substrings that select them, in rule order
# (first match wins); anything else is "other".
INJURY_CATEGORY_RULES = [
    ("hamstring", ["hamstring"]),
    ("knee", ["knee", "acl", "mcl", "meniscus"]),
    ("ankle", ["ankle"]),
    ("calf", ["calf"]),
    ("groin", ["groin", "adductor"]),
    ("muscle", ["muscle", "strain", "tear"]),
    ("back", ["back", "spine"]),
    ("thigh", ["thigh", "quad"]),
    ("upper_body", ["shoulder", "arm"]),
]

# Categories that count as muscle-group injuries in the observed summary.
MUSCLE_GROUP = ["muscle", "hamstring", "calf", "groin"]


def normalize_season(col: Column) -> Column:
    """'2022/23' and '2022-23' become '22/23'; 'YY/YY' stays; other text is kept trimmed."""
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(r"^\d{4}[/-]\d{2}$"),
                  F.concat(F.substring(trimmed, 3, 2), F.lit("/"), F.substring(trimmed, 6, 2))) \
        .otherwise(trimmed)


def season_of_date(date_col: Column) -> Column:
    """The 'YY/YY' season of a date; seasons start on 1 August."""
    start = F.when(F.month(date_col) >= 8, F.year(date_col)).otherwise(F.year(date_col) - 1)
    return F.concat(F.lpad((start % 100).cast("string"), 2, "0"), F.lit("/"),
                    F.lpad(((start + 1) % 100).cast("string"), 2, "0"))


def parse_report_date(col: Column) -> Column:
    """'Jun 1, 2023' or 'June 1, 2023'; anything else (including impossible dates) is NULL."""
    text = F.trim(col)
    return F.coalesce(F.try_to_timestamp(text, F.lit("MMM d, yyyy")),
                      F.try_to_timestamp(text, F.lit("MMMM d, yyyy"))).cast("date")


def parse_duration_days(col: Column) -> Column:
    """'24 days' or '1 day' gives the number; other text, and a number too large to store,
    gives NULL."""
    text = F.trim(col)
    return F.when(text.rlike(r"^\d+ days?$"),
                  F.regexp_extract(text, r"^(\d+)", 1).try_cast("int"))


def injury_category(text: Column) -> Column:
    """First matching category of the lower-cased description."""
    lowered = F.lower(text)
    expr = None
    for category, needles in INJURY_CATEGORY_RULES:
        cond = None
        for needle in needles:
            term = lowered.contains(needle)
            cond = term if cond is None else cond | term
        expr = F.when(cond, category) if expr is None else expr.when(cond, category)
    return expr.otherwise("other")


def severity(days: Column) -> Column:
    """Severity by days out: <=7 minor, <=28 moderate, <=90 severe, else career-threatening."""
    return F.when(days.isNull(), F.lit(None).cast("string")) \
        .when(days <= 7, "minor").when(days <= 28, "moderate").when(days <= 90, "severe") \
        .otherwise("career-threatening")


def title_name_key(col: Column) -> Column:
    """Join key for names: trim, capitalize every letter that follows a non-letter (and the
    first), lower-case the rest, then keep only letters, digits and spaces.

    Unicode-aware, so 'N'golo Rúben-Dias' becomes 'NGolo RúbenDias'.
    """
    trimmed = F.trim(col)
    pieces = F.split(F.lower(trimmed), r"(?<=\P{L})")
    capital = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 20)))
    joined = F.array_join(capital, "")
    return F.regexp_replace(joined, r"[^\p{L}\p{N} ]", "")


def ascii_name_key(col: Column) -> Column:
    """Alternative join key: lower-case, keep only a-z, digits and spaces, squeeze spaces.

    Accented letters are dropped, so it matches fewer names than ``title_name_key``;
    kept for extracts keyed this way.
    """
    kept = F.regexp_replace(F.lower(col), r"[^a-z0-9 ]", "")
    return F.trim(F.regexp_replace(kept, r" +", " "))
