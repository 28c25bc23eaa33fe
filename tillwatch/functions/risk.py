"""Column expressions that convert a model probability to a score, an alert flag and a risk tier."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, rint, when

SCORE_DECIMAL_PLACES = 4
SCORE_SCALE_FACTOR = 10**SCORE_DECIMAL_PLACES

# (tier, minimum score) pairs. A score in any tier triggers an alert.
RISK_TIERS = (("ALTO", 0.85), ("MEDIO", 0.70), ("BAJO", 0.55))
ALERT_THRESHOLD = RISK_TIERS[-1][1]

# Minimum number of alerts for a customer to count as a repeat offender.
REPEAT_ALERTS = 3


def is_valid_probability(probability: Column) -> Column:
    """Return whether a scoring call succeeded. Failed calls log null, NaN or a value outside [0, 1]."""
    return probability.isNotNull() & probability.between(0.0, 1.0)


def to_score(probability: Column | str) -> Column:
    """Round a probability half up to a score. Tiers and thresholds apply to the rounded value."""
    return F.round(probability, SCORE_DECIMAL_PLACES)


def to_scaled_score(score: Column) -> Column:
    """Convert a score to integer ten-thousandths for exact sums and comparisons."""
    return rint(score * SCORE_SCALE_FACTOR).cast("long")


def is_alert(score: Column) -> Column:
    """Return whether a score triggers an alert. A null score returns false, not null."""
    return score.isNotNull() & (score >= ALERT_THRESHOLD)


def risk_level(score: Column) -> Column:
    """Return the risk tier for a score, or null if it does not trigger an alert."""
    return coalesce(*[when(score >= min_score, tier) for tier, min_score in RISK_TIERS])
