"""Predict user inactivity and paid upgrades in the four weeks starting at a cutoff.

User features are computed as of the cutoff and as of each date `training_days` before it, whose four-week label window
ends by the cutoff. A logistic regression is trained on the earlier snapshots and scores the cutoff snapshot. The actual
outcome after the cutoff is returned with the score for evaluation only and does not leak into the model.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from playmart.functions.clock import DAY_MILLIS, midnight_millis
from playmart.storage.scratch import materialize

PERIOD_DAYS = 28
TRAINING_OFFSET_DAYS = (28, 42, 56, 70, 84)
FEATURE_PAGES = (
    "Plans",
    "Upgrade",
    "Downgrade",
    "Cancel",
    "Advert",
    "Error",
    "Help",
    "Like",
    "Dislike",
)

_PAST = "age > 0"
_RECENT = f"age BETWEEN 1 AND {PERIOD_DAYS}"
_FUTURE = f"age BETWEEN {1 - PERIOD_DAYS} AND 0"

# Counts are log-transformed and ages are capped, so outliers from shared accounts or reset clocks do not dominate.
_FEATURES = (
    *(
        f"log1p({count})"
        for count in (
            "events",
            "recent_events",
            "last_week_events",
            "days",
            "recent_days",
        )
    ),
    *(f"least({days}, {2 * PERIOD_DAYS})" for days in ("idle_days", "known_days")),
    "int(level <=> 'paid')",
    "paid_events / events",
    *(f"{page}_views / (events + 10)" for page in FEATURE_PAGES),
    *(f"log1p(recent_{page}_views)" for page in FEATURE_PAGES),
)


def build_user_snapshots(
    events: DataFrame, cutoff: date, training_days: Sequence[int] = TRAINING_OFFSET_DAYS
) -> DataFrame:
    """Aggregate each user's history and next four weeks as of the cutoff and each training date `days_before` it.

    Events are scanned once and aggregated per user and day. Only those rows are replicated for each snapshot date.
    `training_days` gives each training date's offset before the cutoff. Each snapshot uses all history up to its date.
    """
    if min(training_days, default=0) < PERIOD_DAYS:
        raise ValueError(
            f"Training dates must lie at least {PERIOD_DAYS} days before the cutoff"
        )
    relative_day = expr(
        f"floor(ts / {DAY_MILLIS}) - {midnight_millis(cutoff) // DAY_MILLIS} AS day"
    )
    user_days = (
        events.filter(
            f"user_id IS NOT NULL AND ts < {midnight_millis(cutoff) + PERIOD_DAYS * DAY_MILLIS}"
        )
        .groupBy("user_id", relative_day)
        .agg(
            expr("count(*) AS events"),
            expr("count_if(level = 'paid') AS paid_events"),
            expr("max_by(level, struct(ts, event_id)) AS level"),
            *(
                expr(f"count_if(page = '{page}') AS {page}_views")
                for page in FEATURE_PAGES
            ),
        )
    )
    snapshot_offsets = f"explode(array{(0, *training_days)}) AS days_before"
    with_age = user_days.selectExpr("*", snapshot_offsets).withColumn(
        "age", expr("-days_before - day")
    )
    sum_specs = {
        "events": ("events", _PAST),
        "recent_events": ("events", _RECENT),
        "last_week_events": ("events", "age BETWEEN 1 AND 7"),
        "paid_events": ("paid_events", _PAST),
        "days": ("1", _PAST),
        "recent_days": ("1", _RECENT),
        **{f"{page}_views": (f"{page}_views", _PAST) for page in FEATURE_PAGES},
        **{
            f"recent_{page}_views": (f"{page}_views", _RECENT) for page in FEATURE_PAGES
        },
        "events_ahead": ("events", _FUTURE),
        "paid_events_ahead": ("paid_events", _FUTURE),
    }
    snapshots = with_age.groupBy("user_id", "days_before").agg(
        *(
            expr(f"sum(if({period}, {value}, 0)) AS {name}")
            for name, (value, period) in sum_specs.items()
        ),
        expr(f"min(age) FILTER (WHERE {_PAST}) AS idle_days"),
        expr("max(age) AS known_days"),
        expr(f"min_by(level, age) FILTER (WHERE {_PAST}) AS level"),
    )
    return snapshots.filter("events > 0")


def _predict_outcome(snapshots: DataFrame, label_expr: str) -> DataFrame:
    """Train on earlier snapshots and return the cutoff snapshots with `outcome` and its probability (`chance`)."""
    labeled = materialize(
        snapshots.selectExpr(
            "*", f"{label_expr} AS outcome", f"double({label_expr}) AS label"
        )
    )
    labeled = labeled.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(_FEATURES)})"))
    )
    training = labeled.filter("days_before > 0")
    scoring = labeled.filter("days_before = 0")

    num_examples, num_positives = training.selectExpr(
        "count(*)", "count_if(outcome)"
    ).first()
    if num_positives in (0, num_examples):
        # A classifier needs both classes in the training set, so fall back to the smoothed base rate.
        return scoring.withColumn(
            "chance", lit((num_positives + 1) / (num_examples + 2))
        )
    model = LogisticRegression(regParam=0.01, tol=1e-5).fit(training)
    return model.transform(scoring).withColumn(
        "chance", vector_to_array("probability")[1]
    )


def inactivity_risk(
    events: DataFrame, cutoff: date, training_days: Sequence[int] = TRAINING_OFFSET_DAYS
) -> DataFrame:
    """Predict the `risk` that users active in the four weeks before the cutoff are inactive for the next four."""
    scored = _predict_outcome(
        build_user_snapshots(events, cutoff, training_days).filter("recent_events > 0"),
        "events_ahead = 0",
    )
    return scored.selectExpr(
        "user_id", "recent_events", "outcome AS went_inactive", "chance AS risk"
    )


def upgrade_propensity(
    events: DataFrame, cutoff: date, training_days: Sequence[int] = TRAINING_OFFSET_DAYS
) -> DataFrame:
    """Predict the `propensity` to upgrade within four weeks for users on the free level at the cutoff."""
    free_users = build_user_snapshots(
        events.filter("level IS NOT NULL"), cutoff, training_days
    ).filter("level = 'free'")
    scored = _predict_outcome(free_users, "paid_events_ahead > 0")
    return scored.selectExpr(
        "user_id",
        "Plans_views AS plans_views",
        "outcome AS upgraded",
        "chance AS propensity",
    )
