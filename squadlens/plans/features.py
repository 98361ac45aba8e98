"""Model features and labels per player-season row.

The feature matrix has 162 numeric columns: the stored statistics, injury history,
workload, load, fatigue, age, position, discipline and interaction features, team and
position context, global z-scores and a position code. Everything is a column
expression over ``PS`` (players joined to performance rows) plus three small grouped
aggregates joined back, so the whole matrix is one pass of whole-stage generated code
with two or three shuffles of aggregates, never of player rows.

Divisions here use the feature rule: a zero denominator divides by 1 (``per``).
Labels that need randomness use keyed draws (``functions.draws``), so they do not
change with the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, UnivariateFeatureSelector
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squadlens.functions import draws
from squadlens.functions import scoring as S
from squadlens.functions.injury_text import normalize_season
from squadlens.functions.scoring import c, d, per
from squadlens.operators.scalars import with_scalars
from squadlens.session import stored
from squadlens.sources import tables as T

AS_OF = "2024-06-30"
LABEL_SEASON = "23/24"
HISTORY_CUTOFF = "2023-08-01"
MIN_MINUTES = 360
SEED = 42

# Stored statistics used as features: all but the two that are never recorded.
STAT_FEATURES = [name for name, _ in T.PERFORMANCE_STATS if name not in ("pressures", "pressure_success_rate")]

HISTORY_FEATURES = ["career_injuries", "total_days_injured", "avg_recovery_days", "has_injury_history",
                    "injury_prone_score", "recent_injury_count", "days_since_injury", "muscle_injury_count",
                    "knee_injury_count"]

DERIVED_FEATURES = [
    "minutes_per_game", "high_minutes_flag", "workload_consistency", "total_physical_actions",
    "physical_actions_per_game", "dap90", "cap90", "oap90", "composite_workload_score", "high_intensity_actions",
    "intensity_per_minute", "high_intensity_score", "error_rate", "technical_failure_rate", "fatigue_score",
    "contact_events", "contact_per_game", "recovery_demand", "age_risk", "age_workload_interaction",
    "is_defender", "is_midfielder", "is_forward", "is_hybrid", "defensive_efficiency", "passing_efficiency",
    "dribble_success_rate", "discipline_score", "card_risk", "aggressive_play_index", "workload_age_risk",
    "intensity_fatigue", "contact_age_risk", "physical_risk_score", "technical_risk_score", "injury_risk_index",
    "offensive_defensive_ratio", "creation_finishing_ratio", "progressive_actions_per_90",
    "high_intensity_defensive_actions", "minutes_variance", "team_avg_fouls", "position_avg_minutes",
    "minutes_played_zscore", "minutes_played_outlier", "tackles_zscore", "tackles_outlier",
    "fouls_committed_zscore", "fouls_committed_outlier", "injuries_per_year", "chronic_injury_risk",
    "recent_injury_flag", "muscle_injury_risk", "joint_injury_risk", "avg_recovery_time", "quick_recovery",
    "workload_injury_risk", "age_injury_risk", "position_encoded",
]

# The model's feature order: identity numbers, statistics, history, then derived.
FEATURES = ["year_born", "age"] + STAT_FEATURES + HISTORY_FEATURES + DERIVED_FEATURES

ID_COLUMNS = ["performance_id", "player_id", "player_name", "position", "team", "league"]


def _flag(cond: F.Column) -> F.Column:
    """1 when the condition holds, 0 when it fails or is NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def _dbl(col: F.Column) -> F.Column:
    return col.cast("double")


# ---------------------------------------------------------------------------
# Row-level features
# ---------------------------------------------------------------------------

def row_features(ps: DataFrame) -> DataFrame:
    """Workload, load, fatigue, age, position, discipline and interaction features.

    Pure projections, applied in dependency layers so each name is computed once.
    """
    mpg = per(c("minutes_played"), c("games_played"))
    aerials = c("aerial_duels_won") + c("aerial_duels_lost")
    physical = c("tackles") + aerials + c("blocks") + c("clearances")
    layer1 = {
        "minutes_per_game": mpg,
        "workload_consistency": per(c("games_started"), c("games_played")),
        "total_physical_actions": _dbl(physical),
        "physical_actions_per_game": per(physical, c("games_played")),
        "dap90": _dbl(S.dap90()), "cap90": _dbl(S.cap90()), "oap90": _dbl(S.oap90()),
        "high_intensity_actions": _dbl(S.progressive_actions() + c("tackles_won") + c("number_of_dribblers_tackled")),
        "high_intensity_score": _dbl(S.high_intensity_score()),
        "error_rate": F.lit(90.0) * per(c("errors_leading_to_opponent_shot") + S.control_errors(),
                                        c("minutes_played")),
        "technical_failure_rate": per(S.control_errors(), c("carries")),
        "contact_events": _dbl(S.fouls_involved() + c("tackles") + aerials),
        "contact_per_game": per(S.fouls_involved() + c("tackles") + aerials, c("games_played")),
        "recovery_demand": _dbl(S.recovery_demand()),
        "age_risk": _dbl(S.age_factor(c("age"))),
        "is_defender": _flag(c("position").rlike("DF|CB|LB|RB")),
        "is_midfielder": _flag(c("position").rlike("MF|CM|DM|AM")),
        "is_forward": _flag(c("position").rlike("FW|CF|LW|RW")),
        "defensive_efficiency": per(c("tackles_won"), c("tackles")),
        "passing_efficiency": _dbl(c("pass_completion_percentage")) / F.lit(100.0),
        "dribble_success_rate": per(c("number_defenders_taken_on_successfully"),
                                    c("number_attempts_take_on_defender")),
        "discipline_score": _dbl(S.discipline_score()),
        "card_risk": per(c("yellow_cards") + d("2") * c("second_yellow_card") + d("3") * c("red_cards"),
                         c("games_played")),
        "aggressive_play_index": per(F.lit(90) * c("fouls_committed"), c("minutes_played")),
        "offensive_defensive_ratio": per(c("carries") + c("passes_attempted"), c("tackles") + c("interceptions")),
        "creation_finishing_ratio": per(c("shot_creating_actions"), c("shots") + c("goals")),
        "progressive_actions_per_90": _dbl(S.progressive_actions()),
        "high_intensity_defensive_actions": _dbl(c("tackles_won") + c("number_of_dribblers_tackled")),
    }
    x = ps.withColumns(layer1)
    m = c("minutes_per_game")
    fatigue = (m * (F.lit(0.4) + F.lit(0.2) * c("games_played") / F.lit(295))
               + F.lit(0.25) * c("high_intensity_score")
               + F.lit(0.15) * _dbl(c("tackles") + c("interceptions") + c("clearances") + c("blocks")))
    x = x.withColumns({
        "high_minutes_flag": _flag(m > 75),
        "composite_workload_score": F.lit(0.4) * (m + c("dap90")) + F.lit(0.3) * c("oap90")
        + F.lit(0.25) * c("cap90"),
        "intensity_per_minute": per(c("high_intensity_actions"), c("minutes_played")),
        "fatigue_score": fatigue,
        "age_workload_interaction": c("age_risk") * m,
        "workload_age_risk": m * c("age_risk"),
        "contact_age_risk": c("contact_per_game") * c("age_risk"),
        "is_hybrid": _flag(c("is_defender") + c("is_midfielder") + c("is_forward") > 1),
        "physical_risk_score": (F.lit(0.3) * (c("physical_actions_per_game") + c("contact_per_game"))
                                + F.lit(0.4) * c("recovery_demand")) / F.lit(100.0),
        "technical_risk_score": F.lit(0.4) * c("error_rate")
        + F.lit(0.3) * (c("technical_failure_rate") + c("aggressive_play_index")),
    })
    return x.withColumns({
        "intensity_fatigue": c("intensity_per_minute") * c("error_rate"),
        "injury_risk_index": F.lit(0.4) * c("fatigue_score") + F.lit(0.2) * c("discipline_score")
        + F.lit(0.1) * _dbl(c("age")),
    })


ZSCORE_COLUMNS = ["minutes_played", "tackles", "fouls_committed"]


def context_frames(ps: DataFrame) -> dict[str, DataFrame]:
    """Team, position and global statistics of ``ps`` from one grouping-sets aggregation.

    One pass over the rows (combined map-side) yields the team rows (deviation of
    minutes, mean fouls), the position rows (mean minutes) and the global row (mean and
    deviation of minutes, tackles and fouls); the three views read that one small,
    stored result. NULL teams and positions form no group, as in a grouped transform that
    drops NULL keys.
    """
    cols = ["minutes_played", "fouls_committed", "tackles"]
    x = ps.select("team", "position", *[_dbl(c(col)).alias(col) for col in cols])
    g = x.groupingSets([["team"], ["position"], []], "team", "position").agg(
        F.grouping_id().alias("__gid"),
        F.stddev_samp("minutes_played").alias("team_minutes_sd"),
        F.avg("fouls_committed").alias("team_avg_fouls"),
        F.avg("minutes_played").alias("position_avg_minutes"),
        *[agg for col in ZSCORE_COLUMNS for agg in (
            F.avg(col).alias(f"mean_{col}"), F.stddev_samp(col).alias(f"sd_{col}"))])
    # Stored once for the three views. From the size of the file Spark knows that player
    # rows need no shuffle on team or position, which would put a whole group in one task.
    g = stored(g, "feature-context")
    return {
        "teams": g.filter((c("__gid") == 1) & c("team").isNotNull())
        .select("team", "team_minutes_sd", "team_avg_fouls"),
        "positions": g.filter((c("__gid") == 2) & c("position").isNotNull())
        .select("position", "position_avg_minutes"),
        "zstats": g.filter(c("__gid") == 3).select(*[f"{p}_{col}" for col in ZSCORE_COLUMNS
                                                      for p in ("mean", "sd")]),
    }


def apply_context(x: DataFrame, context: dict[str, DataFrame]) -> DataFrame:
    """Join team and position statistics (small, broadcast by size) and attach the
    global statistics; derive team context and z-score features from them."""
    x = x.join(context["teams"], "team", "left").join(context["positions"], "position", "left")
    x = with_scalars(x, context["zstats"])
    cols = {"minutes_variance": F.coalesce(c("team_minutes_sd"), F.lit(0.0))}
    for col in ZSCORE_COLUMNS:
        sd = c(f"sd_{col}")
        z = F.when(sd > 0, (_dbl(c(col)) - c(f"mean_{col}")) / sd).otherwise(F.lit(0.0))
        cols[f"{col}_zscore"] = z
        cols[f"{col}_outlier"] = _flag(F.abs(z) > 2)
    return x.withColumns(cols)


def history_features_frame(events: DataFrame, cutoff: str = HISTORY_CUTOFF) -> DataFrame:
    """Per player with an event strictly before ``cutoff``: count, total and mean days,
    and proneness 0.1 n + 0.2 days / 365 clamped to [0, 1]."""
    ev = events.filter(c("injury_date") < F.lit(cutoff).cast("date"))
    g = ev.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("prior_injuries"),
        F.coalesce(F.sum("days_out"), F.lit(0)).cast("long").alias("prior_days"),
        F.coalesce(F.avg(_dbl(c("days_out"))), F.lit(0.0)).alias("prior_avg_days"))
    prone = F.lit(0.1) * c("prior_injuries") + F.lit(0.2) * c("prior_days") / F.lit(365.0)
    return g.withColumn("prior_proneness", F.least(F.lit(1.0), F.greatest(F.lit(0.0), prone)))


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's injuries strictly before the history cutoff, as opt-in features."""
    return history_features_frame(T.load(spark, data_dir, T.EVENTS))


def injury_features(x: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """History columns (zeros, and 999 days since injury, unless ``history`` is given)
    and the nine features derived from them."""
    if history is None:
        x = x.withColumns({
            "career_injuries": F.lit(0.0), "total_days_injured": F.lit(0.0), "avg_recovery_days": F.lit(0.0),
            "injury_prone_score": F.lit(0.0), "recent_injury_count": F.lit(0.0), "days_since_injury": F.lit(999.0),
            "muscle_injury_count": F.lit(0.0), "knee_injury_count": F.lit(0.0), "injuries_per_year": F.lit(0.0)})
    else:
        h = history.select("player_id", _dbl(c("prior_injuries")).alias("career_injuries"),
                           _dbl(c("prior_days")).alias("total_days_injured"),
                           c("prior_avg_days").alias("avg_recovery_days"),
                           c("prior_proneness").alias("injury_prone_score"))
        x = x.join(h, "player_id", "left").fillna(0.0, ["career_injuries", "total_days_injured",
                                                        "avg_recovery_days", "injury_prone_score"])
        x = x.withColumns({"recent_injury_count": F.lit(0.0), "days_since_injury": F.lit(999.0),
                           "muscle_injury_count": F.lit(0.0), "knee_injury_count": F.lit(0.0),
                           "injuries_per_year": F.lit(0.0)})
    n = c("career_injuries")
    return x.withColumns({
        "has_injury_history": _flag(n > 0),
        "chronic_injury_risk": _flag(n > 3),
        "recent_injury_flag": _flag(c("days_since_injury") < 90),
        "muscle_injury_risk": c("muscle_injury_count") / (n + 1),
        "joint_injury_risk": c("knee_injury_count") / (n + 1),
        "avg_recovery_time": c("total_days_injured") / (n + 1),
        "workload_injury_risk": c("minutes_per_game") * c("injury_prone_score"),
        "age_injury_risk": c("age_risk") * c("injury_prone_score"),
    }).withColumn("quick_recovery", _flag(c("avg_recovery_time") < 21))


# ---------------------------------------------------------------------------
# Position code
# ---------------------------------------------------------------------------

def fit_position_encoder(rows: DataFrame, input_col: str = "position",
                         output_col: str = "position_encoded") -> PipelineModel:
    """Alphabetical position index learned from ``rows``; NULL and unseen values give -1.

    A fitted ``StringIndexer`` (its vocabulary is the distinct positions, a few values)
    followed by a SQL step that maps the indexer's extra bucket to -1; both stages are
    saved with a model.
    """
    indexer = StringIndexer(inputCol=input_col, outputCol="__position_idx", stringOrderType="alphabetAsc",
                            handleInvalid="keep").fit(rows.select(input_col))
    size = len(indexer.labels)
    remap = SQLTransformer(statement=(
        f"SELECT *, CAST(CASE WHEN __position_idx >= {size} THEN -1 ELSE __position_idx END AS INT) "
        f"AS {output_col} FROM __THIS__"))
    return PipelineModel(stages=[indexer, remap])


def position_codes(rows: DataFrame, output_col: str = "position_encoded") -> DataFrame:
    """Alphabetical (code point) index of each distinct non-null position of ``rows``.

    A lazy plan: distinct positions (a few values) numbered by a dense rank. The single
    ordered window runs over the distinct values only, never over player rows.
    """
    vocab = rows.select("position").filter(c("position").isNotNull()).distinct()
    return vocab.select("position", (F.dense_rank().over(Window.orderBy("position")) - 1).cast("int")
                        .alias(output_col))


def with_position_codes(x: DataFrame, vocabulary_rows: DataFrame, output_col: str = "position_encoded"
                        ) -> DataFrame:
    """Join the codes learned from ``vocabulary_rows``; NULL and unseen positions get -1."""
    codes = position_codes(vocabulary_rows, output_col)
    return x.join(codes, "position", "left") \
        .withColumn(output_col, F.coalesce(c(output_col), F.lit(-1)))


def encode_position_frame(players: DataFrame) -> DataFrame:
    coded = with_position_codes(players.select("player_id", "position"), players, "position_index")
    return coded.select("player_id", "position", "position_index")


def encode_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alphabetical position indices from the stored players; unknown values are -1."""
    return encode_position_frame(T.load(spark, data_dir, T.PLAYERS))


# ---------------------------------------------------------------------------
# Feature matrix and training rows
# ---------------------------------------------------------------------------

def season_labels(events: DataFrame, season: str = LABEL_SEASON) -> DataFrame:
    """Distinct players with an event in ``season`` (any spelling of it), labelled 1."""
    return events.filter(normalize_season(c("season")) == season).select("player_id").distinct() \
        .withColumn("label", F.lit(1))


def feature_frame(ps: DataFrame, history: DataFrame | None = None,
                  position_encoder: PipelineModel | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """The 162 features for every row of ``ps`` (identity columns and those in ``keep`` kept).

    Team, position and z-score context is computed over the given rows, in one
    aggregation that also supplies the position vocabulary.
    """
    context = context_frames(ps)
    x = apply_context(row_features(ps), context)
    x = injury_features(x, history)
    if position_encoder is not None:
        x = position_encoder.transform(x)
    else:
        x = with_position_codes(x, context["positions"])
    return x.select(*ID_COLUMNS, *keep, *[_dbl(c(f)).alias(f) for f in FEATURES])


def eligible_rows(spark: SparkSession, data_dir: str, min_minutes: int = MIN_MINUTES) -> DataFrame:
    return T.load_player_rows(spark, data_dir).filter(c("minutes_played") > min_minutes)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 162 model features for every player row with more than 360 minutes."""
    return feature_frame(eligible_rows(spark, data_dir))


def training_frame_of(ps: DataFrame, events: DataFrame, season: str = LABEL_SEASON,
                      history: DataFrame | None = None) -> DataFrame:
    """Feature rows with ``label`` = 1 when the player has an event in ``season``."""
    x = feature_frame(ps, history)
    return x.join(season_labels(events, season), "player_id", "left") \
        .withColumn("label", F.coalesce(c("label"), F.lit(0)))


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_frame_of(eligible_rows(spark, data_dir), T.load(spark, data_dir, T.EVENTS))


# ---------------------------------------------------------------------------
# Feature screening
# ---------------------------------------------------------------------------

def _clean(col: F.Column) -> F.Column:
    """Missing, NaN and infinite values as 0."""
    return F.when(col.isNull() | F.isnan(col) | (F.abs(col) == F.lit(float("inf"))), F.lit(0.0)).otherwise(col)


def class_moments(frame: DataFrame, features: list[str], label: str, clean: bool) -> DataFrame:
    """Per feature and label class: non-null count, mean and, with ``clean``, population variance.

    Features are packed into vectors and reduced per class by the vectorized
    ``Summarizer`` (one aggregate instead of hundreds), then the per-class vectors are
    unpivoted into (class, feature) rows. NULL values are skipped (or read as 0 when
    ``clean``): the value vector holds 0 for them and an indicator vector counts the rest.
    """
    vals = [(_clean(_dbl(c(f))) if clean else F.coalesce(F.nanvl(_dbl(c(f)), F.lit(0.0)), F.lit(0.0)))
            for f in features]
    present = [(F.lit(1.0) if clean else F.when(_dbl(c(f)).isNull() | F.isnan(_dbl(c(f))), F.lit(0.0))
                .otherwise(F.lit(1.0))) for f in features]
    packed = frame.select(c(label).alias("__y"), F.array(*vals).alias("__x"), F.array(*present).alias("__p"))
    packed = packed.select("__y", array_to_vector("__x").alias("__x"), array_to_vector("__p").alias("__p"))
    sums = packed.groupBy("__y").agg(
        Summarizer.sum(c("__x")).alias("__s"), Summarizer.sum(c("__p")).alias("__c"),
        Summarizer.variance(c("__x")).alias("__q"))
    sums = sums.select("__y", vector_to_array("__s").alias("__s"), vector_to_array("__c").alias("__c"),
                       vector_to_array("__q").alias("__q"))
    names = F.array(*[F.lit(f) for f in features])
    long = sums.select("__y", F.posexplode(names).alias("__i", "feature"), "__s", "__c", "__q")
    n, s_, q = (F.element_at(c(x), c("__i") + 1) for x in ("__c", "__s", "__q"))
    mean = F.when(n > 0, s_ / n)
    return long.select("__y", "feature", n.cast("long").alias("n"), mean.alias("m"),
                       (F.when(n > 0, q * (n - 1) / n) if clean else F.lit(None).cast("double")).alias("v"))


def anova_f_frame(frame: DataFrame, features: list[str] = FEATURES, label: str = "label",
                  k: int = 30) -> DataFrame:
    """One-way ANOVA F of each feature against the label classes; rank and top-``k`` flag.

    F = (between-class sum of squares / (K - 1)) / (within-class sum of squares / (N - K)),
    NULL when undefined (one class, or no spread within classes).
    """
    per_class = class_moments(frame, features, label, clean=True)
    total = per_class.groupBy("feature").agg(
        F.sum("n").alias("rows_all"), F.count(F.lit(1)).alias("classes"),
        (F.sum(c("n") * c("m")) / F.sum("n")).alias("grand"))
    j = per_class.join(total, "feature")
    sums = j.groupBy("feature").agg(
        F.first("rows_all").alias("rows_all"), F.first("classes").alias("classes"),
        F.sum(c("n") * (c("m") - c("grand")) * (c("m") - c("grand"))).alias("ssb"),
        F.sum(c("n") * c("v")).alias("ssw"))
    big_n, k_cls = c("rows_all"), c("classes")
    f_score = F.when((k_cls >= 2) & (big_n > k_cls) & (c("ssw") > 0),
                     (c("ssb") / (k_cls - 1)) / (c("ssw") / (big_n - k_cls)))
    scored = sums.select("feature", f_score.alias("f_score"))
    # One row per feature (a few hundred at most): a single ordered window is fine here.
    ranked = scored.withColumn("rank", F.rank().over(Window.orderBy(F.desc_nulls_last("f_score"))).cast("int"))
    return ranked.withColumn("selected", c("rank") <= k)


def selector_stage(k: int = 30, features_col: str = "features", label_col: str = "label",
                   output_col: str = "selected_features") -> UnivariateFeatureSelector:
    """The same top-``k`` ANOVA F selection as a pipeline stage over an assembled vector,
    for use inside a Spark ML ``Pipeline``."""
    return UnivariateFeatureSelector(featuresCol=features_col, labelCol=label_col, outputCol=output_col,
                                     selectionMode="numTopFeatures") \
        .setFeatureType("continuous").setLabelType("categorical").setSelectionThreshold(k)


def feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model features by ANOVA F against the season label and keep the top 30."""
    return anova_f_frame(training_frame(spark, data_dir))


def leakage_frame(frame: DataFrame, features: list[str] = FEATURES, label: str = "label") -> DataFrame:
    """Class means per feature: LEAK when only the positive class is non-zero on average,
    WARN when the means differ by more than 0.5, else OK."""
    per_class = class_moments(frame, features, label, clean=False)
    means = per_class.groupBy("feature").agg(F.max(F.when(c("__y") == 1, c("m"))).alias("mean_pos"),
                                             F.max(F.when(c("__y") == 0, c("m"))).alias("mean_neg"))
    status = F.when((c("mean_pos") > 0) & (c("mean_neg") == 0), "LEAK") \
        .when(F.abs(c("mean_pos") - c("mean_neg")) > 0.5, "WARN").otherwise("OK")
    return means.select("feature", "mean_pos", "mean_neg", status.alias("status"))


def leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare class means of each training feature to flag leaking or suspicious ones."""
    return leakage_frame(training_frame(spark, data_dir))


# ---------------------------------------------------------------------------
# Labels for tables without outcomes
# ---------------------------------------------------------------------------

def rule_target_frame(ps: DataFrame, seed: int = SEED, noise: float = 0.05) -> DataFrame:
    """Any of five workload and age rules, else a keyed ``noise`` draw."""
    x = row_features(ps)
    m, age = c("minutes_per_game"), c("age")
    rules = [(m > 85) & (age > 30), (c("fouls_committed") > 2) & (c("yellow_cards") > d("0.3")),
             (m > 75) & (c("physical_actions_per_game") > 15), (c("error_rate") > 1) & (age > 28),
             (c("recovery_demand") > 100) & (age > 29)]
    hit = None
    for rule in rules:
        term = F.coalesce(rule, F.lit(False))
        hit = term if hit is None else hit | term
    draw = draws.bernoulli(seed, "rule_target", c("player_id"), F.lit(noise))
    return x.select("performance_id", "player_id", hit.alias("rule_hit"),
                    F.when(hit | draw, F.lit(1)).otherwise(F.lit(0)).alias("label"))


def rule_target_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fallback risk label per performance row: five rules or a seeded 5% draw."""
    return rule_target_frame(T.load_player_rows(spark, data_dir))


def _prior_terms(age: F.Column, position: F.Column, minutes: F.Column, fouls: F.Column, tackles: F.Column,
                 minutes_terms: tuple[str, str], fouls_rule: tuple[F.Column, str],
                 tackles_rule: tuple[F.Column, str]) -> F.Column:
    pos = F.upper(position)
    terms = [
        (age > 30, "0.08"), (age > 32, "0.10"),
        (pos.rlike("CB|LB|RB|FB"), "0.05"), (pos.rlike("CF|ST|FW"), "0.04"),
        (minutes > 2500, minutes_terms[0]), (minutes > 3000, minutes_terms[1]),
        (fouls_rule[0], fouls_rule[1]), (tackles_rule[0], tackles_rule[1]),
    ]
    prior = d("0.12")
    for cond, weight in terms:
        prior = prior + F.when(cond, d(weight)).otherwise(d("0"))
    return prior


def prior_risk_frame(ps: DataFrame, seed: int = SEED, as_of: str = AS_OF) -> DataFrame:
    """Rule-based prior, keyed normal noise, clamp to [0.02, 0.80] and a keyed label."""
    age = F.coalesce(c("age"), F.lit(25))
    position = F.coalesce(c("position"), F.lit("MF"))
    minutes = F.coalesce(c("minutes_played"), F.lit(0))
    whole_fouls = F.coalesce(c("fouls_committed"), d("0")).cast("long")
    whole_tackles = F.coalesce(c("tackles"), d("0")).cast("long")
    prior = _prior_terms(age, position, minutes, whole_fouls, whole_tackles, ("0.08", "0.12"),
                         (whole_fouls > 50, "0.04"), (whole_tackles > 80, "0.03"))
    noisy = prior.cast("double") + draws.normal(seed, "prior_noise", c("player_id"), 0.06)
    risk = F.least(F.lit(0.80), F.greatest(F.lit(0.02), noisy))
    fatigue = F.least(F.lit(1.0), minutes.cast("double") / F.lit(3000.0))
    x = ps.select("performance_id", "player_id", prior.alias("__prior"), risk.alias("__risk"),
                  fatigue.alias("__fatigue"))
    return x.select(
        "performance_id", "player_id", F.round(c("__prior"), 3).cast("decimal(4,3)").alias("prior"),
        F.round(c("__risk"), 3).cast("decimal(4,3)").alias("injury_risk_score"),
        F.round(c("__fatigue"), 3).cast("decimal(4,3)").alias("fatigue_score"),
        draws.bernoulli(seed, "prior_label", c("player_id"), c("__risk")).alias("injured_next_month"),
        F.lit(as_of).cast("date").alias("prediction_date"))


def prior_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weak next-month injury labels from a rule-based prior, for tables with no outcomes."""
    return prior_risk_frame(T.load_player_rows(spark, data_dir))


def forward_risk_frame(ps: DataFrame, summary: DataFrame, seed: int = SEED, as_of: str = AS_OF) -> DataFrame:
    """0.7 times the rule prior plus an injury-recency term, clamped to [0, 1], and a keyed label."""
    age = F.coalesce(c("age"), F.lit(25))
    position = F.coalesce(c("position"), F.lit("MF"))
    minutes = F.coalesce(c("minutes_played"), F.lit(0))
    fouls = F.coalesce(c("fouls_committed"), d("0"))
    tackles = F.coalesce(c("tackles"), d("0"))
    prior = _prior_terms(age, position, minutes, fouls, tackles, ("0.06", "0.08"),
                         (fouls > 40, "0.03"), (tackles > 60, "0.03"))
    x = ps.join(summary.select("player_id", "last_injury_date"), "player_id", "left")
    days = F.datediff(F.lit(as_of).cast("date"), c("last_injury_date"))
    recency = F.when(days < 90, d("0.15")).when(days < 180, d("0.08")).otherwise(d("0"))
    risk = F.least(d("1"), F.greatest(d("0"), d("0.7") * prior + recency))
    x = x.select("performance_id", "player_id", risk.alias("__risk"),
                 F.coalesce(days < 180, F.lit(False)).alias("recent_injury_history"))
    return x.select("performance_id", "player_id",
                    F.round(c("__risk"), 3).cast("decimal(4,3)").alias("injury_risk_score"),
                    "recent_injury_history",
                    draws.bernoulli(seed, "forward_label", c("player_id"), c("__risk").cast("double"))
                    .alias("injured_next_month"))


def forward_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-month risk labels from a rule prior plus observed injury recency."""
    return forward_risk_frame(T.load_player_rows(spark, data_dir), T.load(spark, data_dir, T.SUMMARY))


def label_summary_frame(labels: DataFrame, label: str = "injured_next_month",
                        risk: str = "injury_risk_score") -> DataFrame:
    """Rows, positives, positive rate, mean risk and whether a model can train on it."""
    g = labels.agg(F.count(F.lit(1)).alias("rows"), F.count_if(c(label)).alias("positives"),
                   F.avg(_dbl(c(risk))).alias("mean_risk"))
    return g.select("rows", "positives",
                    F.coalesce(F.try_divide(_dbl(c("positives")), _dbl(c("rows"))), F.lit(0.0)).alias("rate"),
                    "mean_risk", (c("positives") >= 1).alias("usable"))


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the prior-based label table."""
    return label_summary_frame(prior_risk_labels(spark, data_dir))


# ---------------------------------------------------------------------------
# Merging rows of one name
# ---------------------------------------------------------------------------

# Minutes-weighted columns and the ratios rebuilt from merged totals (zero
# denominators read as 1): name -> (numerator, denominator, scale).
WEIGHTED_FEATURES = ["label", "injury_prone_score", "fatigue_score", "percentage_of_dribblers_tackled"]
MERGED_RATIOS = {
    "pass_completion_percentage": ("passes_completed", "passes_attempted", 100.0),
    "short_pass_completion_percentage": ("short_passes_completed", "short_passes_attempted", 100.0),
    "medium_pass_completion_percentage": ("medium_passes_completed", "medium_passes_attempted", 100.0),
    "long_pass_completion_percentage": ("long_passes_completed", "long_passes_attempted", 100.0),
    "percentage_of_take_on_success": ("number_defenders_taken_on_successfully",
                                      "number_attempts_take_on_defender", 100.0),
    "percentage_tackled_by_defender_during_take_on": ("number_times_tackled_by_defender_during_take_on",
                                                      "number_attempts_take_on_defender", 100.0),
    "shots_on_target_percentage": ("shots_on_target", "shots", 100.0),
    "goals_per_shot": ("goals", "shots", 1.0),
    "goals_per_shot_on_target": ("goals", "shots_on_target", 1.0),
}


def merge_feature_rows_frame(frame: DataFrame, key: str = "player_name", order_by: str = "performance_id"
                             ) -> DataFrame:
    """One row per ``key``: identity from the first row (by ``order_by``), teams as sorted
    distinct names joined by ' + ', statistics summed, label, proneness and fatigue
    minutes-weighted (label 1 if its weighted mean is above 0), and ratios rebuilt for
    merged rows. ``rows_merged`` counts the rows behind each output row.

    One grouped aggregation with partial aggregation; a name shared by very many rows
    is reduced map-side before the shuffle.
    """
    first_cols = [x for x in ("player_id", "position", "league", "nation", "age", "year_born")
                  if x in frame.columns]
    numeric = [f.name for f in frame.schema.fields
               if f.dataType.typeName() in ("double", "integer", "long", "decimal")
               and f.name not in (key, order_by, *first_cols, *WEIGHTED_FEATURES)]
    minutes = _dbl(c("minutes_played"))
    aggs = [F.count(F.lit(1)).alias("rows_merged"), F.min(order_by).alias(order_by)]
    aggs += [F.min_by(c(x), F.when(c(x).isNotNull(), c(order_by))).alias(x) for x in first_cols]
    if "team" in frame.columns:
        aggs.append(F.array_join(F.array_sort(F.collect_set("team")), " + ").alias("team"))
    aggs += [F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in numeric]
    for x in WEIGHTED_FEATURES:
        if x in frame.columns:
            ok = c(x).isNotNull() & minutes.isNotNull()
            wsum, wtot = F.sum(F.when(ok, _dbl(c(x)) * minutes)), F.sum(F.when(ok, minutes))
            aggs.append(F.coalesce(F.try_divide(wsum, wtot), F.avg(_dbl(c(x)))).alias(x))
    merged = frame.groupBy(key).agg(*aggs)
    rebuilt = {}
    for x, (num, den, scale) in MERGED_RATIOS.items():
        if x in merged.columns and num in merged.columns and den in merged.columns:
            rebuilt[x] = F.when(c("rows_merged") > 1, F.lit(scale) * per(c(num), c(den))).otherwise(c(x))
    if "aerial_duels_won_percentage" in merged.columns:
        rebuilt["aerial_duels_won_percentage"] = F.when(
            c("rows_merged") > 1,
            F.lit(100.0) * per(c("aerial_duels_won"), c("aerial_duels_won") + c("aerial_duels_lost"))
        ).otherwise(c("aerial_duels_won_percentage"))
    if "label" in merged.columns:
        rebuilt["label"] = F.when(c("label") > 0, F.lit(1)).otherwise(F.lit(0))
    return merged.withColumns(rebuilt)


def merge_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled feature rows, one for each player name.

    The statistics are merged first and the features derived from the merged totals, so
    that flags, scores and z-scores mean the same as for a player with one row.
    """
    rows = eligible_rows(spark, data_dir).join(season_labels(T.load(spark, data_dir, T.EVENTS)), "player_id", "left")
    merged = merge_feature_rows_frame(rows.withColumn("label", F.coalesce(c("label"), F.lit(0))))
    return feature_frame(merged, keep=["label", "rows_merged"])
