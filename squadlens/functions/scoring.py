"""Workload and risk formulas as column expressions.

All additive scores are built from exact decimal literals, so thresholds such as
0.7 + 0.1 >= 0.8 hold exactly, and Spark keeps every expression inside whole-stage
code generation. Two divisions are kept apart on purpose:

* ``ratio(a, b)``  - NULL when ``b`` is 0 (the analytical queries' rule);
* ``per(a, b)``    - divides by 1 when ``b`` is 0 (the feature pipeline's rule).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def d(value: str) -> Column:
    """An exact decimal literal."""
    return F.lit(Decimal(value))


def c(name: str) -> Column:
    return F.col(name)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def per(num: Column, den: Column) -> Column:
    """``num / den`` as double, dividing by 1 when ``den`` is 0."""
    den_d = den.cast("double")
    return num.cast("double") / F.when(den_d == 0, F.lit(1.0)).otherwise(den_d)


def ladder(rules: list[tuple[Column, object]], default: object) -> Column:
    """First matching rule wins; ``default`` otherwise (also for NULL inputs)."""
    expr = None
    for cond, value in rules:
        val = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    dflt = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(dflt)


# ---------------------------------------------------------------------------
# Shared load scores
# ---------------------------------------------------------------------------

def mpg() -> Column:
    """Minutes per game, NULL at 0 games."""
    return ratio(c("minutes_played"), c("games_played"))


def aerials() -> Column:
    return c("aerial_duels_won") + c("aerial_duels_lost")


def dap90() -> Column:
    """Defensive action points."""
    return (d("0.5") * (c("tackles_won") + c("interceptions") + c("number_of_dribblers_tackled"))
            + d("0.25") * c("aerial_duels_won")
            + d("0.1") * (c("clearances") + c("shots_blocked") + c("passes_blocked")
                          + c("number_of_loose_balls_recovered")))


def cap90(legacy: bool = False) -> Column:
    """Creative action points. ``legacy`` adds 0.05 instead of weighting progressive carries."""
    carries_term = (c("progressive_carries") + d("0.05")) if legacy else d("0.05") * c("progressive_carries")
    return (d("0.7") * c("assists") + d("0.5") * c("assisted_shots")
            + d("0.25") * (c("shot_creating_actions") + c("successful_dribbles_leading_to_shot"))
            + d("0.1") * (c("progressive_passes_count") + c("pass_completion_percentage"))
            + carries_term
            + d("0.01") * c("completed_crosses_into_18"))


def oap90() -> Column:
    """Offensive action points."""
    return (c("assists") + d("0.8") * c("goals_per_shot_on_target")
            + d("0.5") * (c("shots_on_target") + c("shots_leading_to_goal_scoring_shot"))
            + d("0.2") * c("successful_dribbles_leading_to_goal")
            + d("0.1") * c("shots_leading_to_another_shot"))


def high_intensity_score() -> Column:
    return (d("0.25") * (c("progressive_carries") + c("progressive_carry_distance"))
            + d("0.2") * c("successful_dribbles_leading_to_shot")
            + d("0.15") * (c("number_attempts_take_on_defender") + aerials()))


def fatigue_score(mpg_col: Column) -> Column:
    return (mpg_col * (F.lit(0.4) + F.lit(0.2) * c("games_played") / F.lit(295))
            + d("0.25") * high_intensity_score()
            + d("0.15") * (c("tackles") + c("interceptions") + c("clearances") + c("blocks")))


def discipline_score() -> Column:
    return d("0.5") * c("fouls_committed") + c("yellow_cards") + d("3") * c("red_cards")


def composite_workload_score(mpg_col: Column) -> Column:
    return F.lit(0.4) * (mpg_col + dap90()) + d("0.3") * oap90() + d("0.25") * cap90()


def injury_risk_index(fatigue: Column, discipline: Column) -> Column:
    return F.lit(0.4) * fatigue + d("0.2") * discipline + d("0.1") * c("age")


def recovery_demand() -> Column:
    return (d("2") * c("tackles")
            + d("1.5") * (c("fouls_committed") + c("progressive_carries") + c("shots_blocked"))
            + d("1.3") * c("number_attempts_take_on_defender")
            + d("1.2") * aerials())


def progressive_actions() -> Column:
    return c("progressive_carries") + c("progressive_passes_count")


def fouls_involved() -> Column:
    return c("fouls_committed") + c("fouls_drawn")


def tackle_exposure() -> Column:
    return c("tackles") + c("number_of_times_dribbled_past_by_opponent")


def control_errors() -> Column:
    return c("dispossessed_carries") + c("missed_carries")


def fatigue_per_90() -> Column:
    """The position-ranked score's running-load term."""
    return (d("1.2") * c("progressive_carries") + c("total_carry_distance")
            + d("0.7") * (c("carries") + c("progressive_passes_count"))
            + d("0.5") * (c("aerial_duels_won") + c("shots") + c("number_of_loose_balls_recovered")
                          + c("tackles_won"))
            + d("0.3") * c("passes_attempted"))


# ---------------------------------------------------------------------------
# Ladders
# ---------------------------------------------------------------------------

def age_factor(age: Column) -> Column:
    """Age curve of the global and alert risk scores: U-shaped, NULL age 0.38."""
    return ladder([(age < 20, d("0.35")), (age <= 23, d("0.32")), (age <= 27, d("0.29")),
                   (age <= 30, d("0.32")), (age <= 33, d("0.35"))], d("0.38"))


def age_factor_position(age: Column) -> Column:
    """Age curve of the position-ranked risk score, NULL age 0.40."""
    return ladder([(age < 20, d("0.35")), (age <= 23, d("0.31")), (age <= 27, d("0.27")),
                   (age <= 30, d("0.31")), (age <= 33, d("0.35"))], d("0.40"))


def risk_category(score: Column) -> Column:
    return ladder([(score >= 0.8, "CRITICAL"), (score >= 0.65, "VERY HIGH"), (score >= 0.5, "HIGH"),
                   (score >= 0.35, "MODERATE")], "LOW")


def risk_level_upper(score: Column) -> Column:
    """Dashboard level rule (closed lower bounds): 0.7 is CRITICAL."""
    return ladder([(score >= 0.7, "CRITICAL"), (score >= 0.5, "HIGH"), (score >= 0.3, "MODERATE")], "LOW")


def model_risk_level(prob: Column) -> Column:
    """Model level rule (closed upper bounds): 0.7 is High."""
    return ladder([(prob <= 0.3, "Low"), (prob <= 0.5, "Moderate"), (prob <= 0.7, "High")], "Critical")


RISK_LEVEL_SQL = """CASE WHEN score >= 0.7 THEN 'CRITICAL' WHEN score >= 0.5 THEN 'HIGH'
WHEN score >= 0.3 THEN 'MODERATE' ELSE 'LOW' END"""


def register_risk_level_function(spark) -> None:
    """Expose the dashboard level rule to SQL as ``get_risk_level(score)``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION get_risk_level(score DOUBLE) "
              f"RETURNS STRING RETURN {RISK_LEVEL_SQL}")
