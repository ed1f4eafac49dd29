"""Column expressions for efficiency, performance, rating and chemistry metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights and initial values of the scoring model.
KEY_PASS_WEIGHT = 2
NEUTRAL_DUEL_WEIGHT = 0.5
SAVED_SHOT_WEIGHT = 0.5
MATCH_MINUTES = 90
FULL_MATCH_FACTOR = 1.05
FOUL_PENALTY = 0.005
OWN_GOAL_PENALTY = 0.05
INITIAL_RATING = 0.5
INITIAL_CHEMISTRY = 0.5

# Rating deltas below this tolerance are floating-point noise and must not determine the sign of a chemistry term.
DELTA_EPSILON = 1e-12

EFFICIENCIES = ("pass_acc", "duel_eff", "fkick_eff", "shots_eff")


def safe_divide(
    dividend: Column, divisor: Column, otherwise: Column | float = 0.0
) -> Column:
    """Return `dividend / divisor`, or `otherwise` if the divisor is 0 or either operand is null."""
    return F.coalesce(F.try_divide(dividend, divisor), F.lit(otherwise))


def pass_accuracy(
    accurate_normal: Column,
    accurate_key: Column,
    normal: Column,
    key: Column,
    otherwise: Column | float = 0.0,
) -> Column:
    """Compute the fraction of accurate passes, with key passes weighted double."""
    return safe_divide(
        accurate_normal + KEY_PASS_WEIGHT * accurate_key,
        normal + KEY_PASS_WEIGHT * key,
        otherwise,
    )


def duel_efficiency(
    won: Column, neutral: Column, duels: Column, otherwise: Column | float = 0.0
) -> Column:
    """Compute the fraction of duels won, counting a neutral duel as half a win."""
    return safe_divide(won + NEUTRAL_DUEL_WEIGHT * neutral, duels, otherwise)


def free_kick_efficiency(effective: Column, penalties: Column, kicks: Column) -> Column:
    """Compute effective kicks plus penalties per kick. An effective penalty counts twice, so the ratio can reach 2."""
    return safe_divide(effective + penalties, kicks)


def shot_efficiency(goals: Column, saved: Column, shots: Column) -> Column:
    """Compute goals per shot, counting any other shot on target as half a goal."""
    return safe_divide(goals + SAVED_SHOT_WEIGHT * saved, shots)


def efficiencies(*names: str) -> list[Column]:
    """Build the named efficiency columns (all four by default) from the match counter columns."""
    formulas = {
        "pass_acc": (pass_accuracy, ("anp", "akp", "np + anp", "kp")),
        "duel_eff": (duel_efficiency, ("dwc", "dnc", "total_duels")),
        "fkick_eff": (free_kick_efficiency, ("eff_k", "penalty", "total_kicks")),
        "shots_eff": (shot_efficiency, ("sot_goal", "shots_on_target", "total_shots")),
    }
    selected = [(name, *formulas[name]) for name in names or EFFICIENCIES]
    return [
        formula(*map(F.expr, inputs)).alias(name) for name, formula, inputs in selected
    ]


def playing_time_factor(sub_minute: Column) -> Column:
    """Return the substitution minute (on or off) as a fraction of the match, or `FULL_MATCH_FACTOR` if it is null."""
    return F.coalesce(sub_minute / MATCH_MINUTES, F.lit(FULL_MATCH_FACTOR))


def contribution(
    factor: Column,
    pass_acc: Column,
    duel_eff: Column,
    fkick_eff: Column,
    shots_on_target: Column,
) -> Column:
    """Average the three efficiency ratios and the shots-on-target count, then scale by playing time."""
    return factor * (pass_acc + duel_eff + fkick_eff + shots_on_target) / 4


def performance(contrib: Column, fouls: Column, own_goals: Column) -> Column:
    """Compute performance as contribution minus deductions for fouls and own goals."""
    return contrib - FOUL_PENALTY * fouls - OWN_GOAL_PENALTY * own_goals


def rating_delta(before: Column, after: Column) -> Column:
    """Return the decrease in rating (negative for an increase), treating changes below `DELTA_EPSILON` as 0."""
    delta = before - after
    return F.when(F.abs(delta) < DELTA_EPSILON, 0.0).otherwise(delta)


def chemistry_term(delta1: Column, delta2: Column, same_team: Column) -> Column:
    """Compute the change in a pair's chemistry from one match.

    The change is positive when teammates' ratings move in the same direction or opponents' move in opposite directions.
    """
    direction = F.signum(delta1) * F.signum(delta2) * F.when(same_team, 1).otherwise(-1)
    # Adding 0.0 normalizes -0.0 to 0.0.
    return direction * F.abs(delta1 + delta2) / 2 + 0.0


def descending_score_order(score_col: str, tiebreak_col: str) -> list[Column]:
    """Build sort keys for descending score with a tiebreaker, rounding the score to ignore floating-point noise."""
    return [F.round(score_col, 9).desc(), F.col(tiebreak_col)]


def to_fixed_point(column: str) -> Column:
    """Cast a double column to decimal so that subtracting long running sums does not lose precision."""
    return F.col(column).cast("decimal(37, 18)")
