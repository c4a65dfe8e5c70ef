"""Football event codes, action predicates and pitch coordinate helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event type codes used by the feed.
PASS = "1"
TACKLE = "2"
INTERCEPTION = "3"
CLEARANCE = "4"
DRIBBLE = "5"
SHOT_WIDE = "8"
SHOT_SAVED = "9"
GOAL = "10"
SAVE = "11"
CARD = "12"
PLAYER_OFF = "13"
PLAYER_ON = "14"
RECOVERY = "17"

SHOT_TYPES = (SHOT_WIDE, SHOT_SAVED, GOAL)
DEFENSIVE_ACTION_TYPES = (TACKLE, INTERCEPTION, CLEARANCE, SAVE)
ON_BALL_TYPES = (PASS, TACKLE, INTERCEPTION, DRIBBLE, *SHOT_TYPES, RECOVERY)

# Qualifier type codes used by the feed.
QUALIFIER_TYPES = {
    "length": "1",
    "header": "2",
    "end_x": "3",
    "end_y": "4",
    "angle": "5",
    "zone": "6",
    "long_ball": "7",
    "cross": "8",
    "card_colour": "10",
    "lineup": "11",
}

# Coordinates range from 0 to 100 on both axes, and each team attacks towards x = 100.
PITCH_SIZE = 100
N_ZONES_X = 10
N_ZONES_Y = 5


def is_type(*type_ids: str) -> Column:
    return F.col("type_id").isin(*type_ids)


def is_completed_pass() -> Column:
    return is_type(PASS) & (F.col("outcome") == 1)


def is_on_loan() -> Column:
    """Return whether a player in the landing table is on loan. Never null."""
    return F.col("loan_ind").eqNullSafe(1)


def action_predicates() -> dict[str, Column]:
    """Return the predicate for each action counted in reports, keyed by metric name."""
    return {
        "passes": is_type(PASS),
        "completed_passes": is_completed_pass(),
        "shots": is_type(*SHOT_TYPES),
        "goals": is_type(GOAL),
        "tackles": is_type(TACKLE),
        "cards": is_type(CARD),
    }


def count_actions(*actions: str) -> list[Column]:
    """Return one count aggregate per action, aliased to the action name."""
    predicates = action_predicates()
    return [F.count_if(predicates[action]).alias(action) for action in actions]


def is_on_pitch(x: Column, y: Column) -> Column:
    return x.between(0, PITCH_SIZE) & y.between(0, PITCH_SIZE)


def pitch_zone(x: Column, y: Column) -> Column:
    """Map a pitch position to its grid cell `(zone_x, zone_y)`. The upper bounds fall in the last cells."""

    def zone_index(coordinate: Column, n_zones: int) -> Column:
        return F.least(
            F.floor(coordinate * n_zones / PITCH_SIZE), F.lit(n_zones - 1)
        ).cast("int")

    return F.struct(
        zone_index(x, N_ZONES_X).alias("zone_x"),
        zone_index(y, N_ZONES_Y).alias("zone_y"),
    )
