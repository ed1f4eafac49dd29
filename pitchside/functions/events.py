"""Event classification rules and counter expressions.

The rules are evaluated once, right after the scan, into an integer bitmask (`marks`) with a bit set for each
counter that the event increments. Shuffles and streaming state then carry the bitmask instead of tag arrays.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event codes of the match feed.
DUEL = 1
FOUL = 2
FREE_KICK = 3
PASS = 8
SHOT = 10
OWN_GOAL = 102

# Sub-event code that identifies a free kick as a penalty.
PENALTY = 35

# Tag IDs of the match feed.
GOAL = 101
KEY_PASS = 302
LOST = 701
NEUTRAL = 702
WON = 703
ACCURATE = 1801
INACCURATE = 1802

EVENT_TYPES = {
    DUEL: "duel",
    FOUL: "foul",
    FREE_KICK: "free_kick",
    PASS: "pass",
    SHOT: "shot",
    OWN_GOAL: "own_goal",
}

LATE_AFTER_SECONDS = 3600


def _has_tag(tag: int) -> str:
    return f"(array_contains(tag_ids, {tag}) IS TRUE)"


# Counter -> (event code, condition on tags and sub-code). Passes are inaccurate (np), key (kp), accurate but not
# key (anp), or accurate and key (akp). Duels are won (dwc), neutral (dnc) or lost (dlc). eff_k counts effective
# free kicks, sot_goal counts goals from shots, and mfoul counts fouls.
_MATCH_RULES = {
    "np": (PASS, f"{_has_tag(INACCURATE)} AND NOT {_has_tag(ACCURATE)}"),
    "kp": (
        PASS,
        f"{_has_tag(KEY_PASS)} AND ({_has_tag(ACCURATE)} OR NOT {_has_tag(INACCURATE)})",
    ),
    "anp": (PASS, f"{_has_tag(ACCURATE)} AND NOT {_has_tag(KEY_PASS)}"),
    "akp": (PASS, f"{_has_tag(ACCURATE)} AND {_has_tag(KEY_PASS)}"),
    "dwc": (
        DUEL,
        f"{_has_tag(WON)} AND NOT {_has_tag(NEUTRAL)} AND NOT {_has_tag(LOST)}",
    ),
    "dnc": (DUEL, f"{_has_tag(NEUTRAL)} AND NOT {_has_tag(LOST)}"),
    "dlc": (DUEL, _has_tag(LOST)),
    "total_duels": (
        DUEL,
        f"{_has_tag(LOST)} OR {_has_tag(NEUTRAL)} OR {_has_tag(WON)}",
    ),
    "eff_k": (FREE_KICK, _has_tag(ACCURATE)),
    "penalty": (FREE_KICK, f"sub_event_code = {PENALTY}"),
    "pen_goals": (FREE_KICK, f"sub_event_code = {PENALTY} AND {_has_tag(GOAL)}"),
    "total_kicks": (FREE_KICK, "true"),
    "total_shots": (SHOT, "true"),
    "shots_on_target": (SHOT, f"{_has_tag(ACCURATE)} AND NOT {_has_tag(GOAL)}"),
    "sot_goal": (SHOT, f"{_has_tag(ACCURATE)} AND {_has_tag(GOAL)}"),
    "mfoul": (FOUL, "true"),
    "own_goals": (OWN_GOAL, "true"),
}
_RULES = {**_MATCH_RULES, "passes": (PASS, "true"), "duels": (DUEL, "true")}

# COUNTERS are published per match and player. ALL_COUNTERS adds the unfiltered pass and duel counts.
COUNTERS = tuple(_MATCH_RULES)
ALL_COUNTERS = tuple(_RULES)

# Each derived counter is a sum of mutually exclusive base counters.
_DERIVED_COUNTERS = {
    "goals": ("sot_goal", "pen_goals"),
    "normal_passes": ("np", "anp"),
    "shots": ("total_shots",),
    "fouls": ("mfoul",),
}
_COUNTER_MASKS = {name: 1 << position for position, name in enumerate(_RULES)}


def _rule_names(counter: str) -> tuple[str, ...]:
    return _DERIVED_COUNTERS.get(counter, (counter,))


def counter_condition(counter: str) -> str:
    """Build a SQL predicate on `event_code`, `sub_event_code` and `tag_ids` for events that increment the counter."""
    rules = [_RULES[name] for name in _rule_names(counter)]
    return " OR ".join(
        f"(event_code = {code} AND ({condition}))" for code, condition in rules
    )


def counter_flags(counters: Iterable[str] = ALL_COUNTERS) -> Column:
    """Encode which of the given counters an event increments as a bitmask. Tags are read only if a rule needs them."""
    names = dict.fromkeys(name for counter in counters for name in _rule_names(counter))
    return F.expr(
        " | ".join(
            f"IF({counter_condition(name)}, {_COUNTER_MASKS[name]}, 0)"
            for name in names
        )
        or "0"
    ).alias("marks")


def flag_condition(counter: str) -> str:
    """Build the SQL predicate equivalent to `counter_condition` on the `marks` bitmask."""
    return (
        f"((marks & {sum(_COUNTER_MASKS[name] for name in _rule_names(counter))}) != 0)"
    )


def increment(counter: str) -> str:
    """Build a SQL expression on `marks` that is 1 if the event increments the counter and 0 otherwise."""
    return f"int({flag_condition(counter)})"


def count_aggregates(*counters: str) -> list[Column]:
    """Build aggregate expressions that count the flagged events for each counter."""
    return [F.expr(f"count_if({flag_condition(name)}) AS {name}") for name in counters]


def sum_aggregates(*counters: str) -> list[Column]:
    """Build aggregate expressions that sum each counter column, keeping its name and defaulting to 0."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in counters]


def event_type() -> Column:
    """Map `event_code` to its event type name, or 'other' if it is unknown."""
    cases = " ".join(f"WHEN {code} THEN '{name}'" for code, name in EVENT_TYPES.items())
    return F.expr(f"CASE event_code {cases} ELSE 'other' END AS event_type")


def lag_seconds() -> Column:
    """Return the lag in seconds between event time and arrival time."""
    return F.expr("(unix_micros(received_at) - unix_micros(ts)) / 1e6")


def is_late() -> Column:
    """Return whether an event arrived more than an hour after its event time."""
    return lag_seconds() > LATE_AFTER_SECONDS
