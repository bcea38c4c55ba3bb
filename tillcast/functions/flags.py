"""Calendar rules for the promotion, opening-hours and construction flags."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions import clock

Span = tuple[int, int]


@dataclass(frozen=True)
class FlagRule:
    """A rule that sets a flag when every configured calendar field is within its inclusive range.

    Calendar fields and the validity period are evaluated in ``zone``. Training and forecasting
    evaluate the same rule, so they always use the same time zone.
    """

    name: str
    zone: str
    iso_weeks: Span | None = None
    months: Span | None = None
    weekdays: Span | None = None
    hours: Span | None = None
    valid_from: datetime = datetime(2025, 1, 1)
    valid_to: datetime = datetime(2025, 12, 31)

    def holds_on_clock(self, wall_time: Column) -> Column:
        """Return whether the rule matches a wall-clock time in its time zone."""
        condition = F.lit(True)
        for extract_field, bounds in (
            (clock.iso_week_of, self.iso_weeks),
            (clock.month_of, self.months),
            (clock.weekday_of, self.weekdays),
            (clock.hour_of, self.hours),
        ):
            if bounds:
                condition &= extract_field(wall_time).between(*bounds)
        return condition

    def assumed(self, times: Column | str) -> Column:
        """Return the 0/1 flag for forecasting, assuming the rule also applies outside its validity period."""
        return self.holds_on_clock(clock.utc_to_wall(times, self.zone)).cast("int")

    def known(self, times: Column | str) -> Column:
        """Return the 0/1 flag for training, or null outside the validity period or in an ambiguous DST hour.

        Sales in an ambiguous hour cannot be mapped to UTC, so that hour must be excluded from training.
        """
        wall_time = clock.utc_to_wall(times, self.zone)
        is_valid = wall_time.between(
            clock.timestamp_literal(self.valid_from),
            clock.timestamp_literal(self.valid_to),
        )
        if self.zone != clock.UTC:
            is_valid &= ~clock.is_ambiguous_time(wall_time, self.zone)
        return F.when(is_valid, self.assumed(times))


# Default business calendar: three promotions, two opening-hours schedules and construction work.
PROMOTION_RULES = (
    FlagRule("si_promo", clock.UTC, iso_weeks=(41, 51)),
    FlagRule("pr_promo", clock.UTC, iso_weeks=(40, 51)),
    FlagRule("ha_promo", clock.UTC, iso_weeks=(44, 44)),
)
OPENING_RULES = (
    FlagRule("k_open", clock.LOCAL_ZONE, hours=(7, 22)),
    FlagRule("g_open", clock.LOCAL_ZONE, hours=(10, 21)),
)
CONSTRUCTION_RULE = FlagRule(
    "const",
    clock.LOCAL_ZONE,
    months=(8, 11),
    weekdays=(1, 4),
    hours=(9, 17),
    valid_to=datetime(2025, 11, 15),
)
CALENDAR_RULES = (*PROMOTION_RULES, *OPENING_RULES, CONSTRUCTION_RULE)

PROMOTION_FLAGS = [rule.name for rule in PROMOTION_RULES]
OPENING_FLAGS = [rule.name for rule in OPENING_RULES]
CONSTRUCTION_FLAGS = [CONSTRUCTION_RULE.name]
FLAGS = [*CONSTRUCTION_FLAGS, *PROMOTION_FLAGS, *OPENING_FLAGS]


@dataclass(frozen=True)
class Scenario:
    """A named set of rules assumed active for a forecast. Flags without a rule default to 0."""

    name: str
    rules: tuple[FlagRule, ...]

    def flags(self, times: Column | str) -> dict[str, Column]:
        """Return all six flag columns, keyed by name."""
        rule_flags = {rule.name: rule.assumed(times) for rule in self.rules}
        return {flag: rule_flags.get(flag, F.lit(0)) for flag in FLAGS}


BASE_SCENARIO = Scenario("base", (*PROMOTION_RULES, *OPENING_RULES))
WHAT_IF_SCENARIOS = (
    Scenario("construction", CALENDAR_RULES),
    Scenario("no_promotions", OPENING_RULES),
)
