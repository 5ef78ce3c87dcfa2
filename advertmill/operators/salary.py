"""Annual pay from free text such as '$80 - $100 per hour' or 'Up to $150k + super'.

The text goes through four stages, each of which is also an operator of its own: it is rewritten to
one spelling, a low and a high amount are found, the pay period is decided, and the amounts are
repaired. A `PayRules` value says what each stage does:

* `STANDARD` guesses a missing period from the size of the amount, and repairs bounds that are a
  factor of 1,000 apart. Published figures use it, so its known misreadings are kept.
* `CORRECTED` fixes those: weekly pay, '$92.5k', one-sided ranges and reversed ranges.
* `BASIC` neither guesses nor repairs.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmill.functions.text import WHITESPACE_CHARS, UNKNOWN, coalesce_unknown
from advertmill.operators.columns import with_columns_evaluated_once

HOURS_PER_YEAR = 1976
DAYS_PER_YEAR = 260
WEEKS_PER_YEAR = 52
FORTNIGHTS_PER_YEAR = 26

PAY_COLUMNS = ("pay_min", "pay_max", "per_annum", "per_hour", "per_day")

# Aliases for each pay period, in replacement order.
HOURLY_ALIASES = "per hour|p. h.|p.h.|p/h|ph|/hour|/ hour|/hr|/h|perhour|an hour".split(
    "|"
)
DAILY_ALIASES = (
    "per day|perday|p. d.|p.d.|p/d|a day|daily|/day|pd|dr|day rate|dayrate".split("|")
)
FORTNIGHTLY_ALIASES = (
    "per fortnight|perfortnight|p. fn.|p.fn.|p/fn|2 weeks|2weeks|2-weeks|a fortnight|a f.n.|a fn"
).split("|")
WEEKLY_ALIASES = "per week|perweek|p. wk.|p.wk.|p/wk|a week|a w.|a wk".split("|")
ANNUAL_ALIASES = (
    "per annum|perannum|p. yr.|p.yr.|p/yr|per year|peryear|p.a.|pa|p.a".split("|")
)

# A rewrite takes a SQL expression for the text and returns a new expression that wraps it.
Rewrite = Callable[[str], str]


class PayPeriod(NamedTuple):
    """A pay period, its annualization multiplier, and the condition under which it applies.

    The condition is a SQL predicate over `salary_formatted`, `low`, `high` and `_typical`, which
    is the midpoint of the range, or the only bound of a one-sided range.
    """

    name: str
    multiplier: float
    condition: str


class RepairRule(NamedTuple):
    """Replacement bounds, as SQL over `low` and `high`, for rows that match a condition."""

    condition: str
    low: str
    high: str


@dataclass(frozen=True)
class PayRules:
    """Salary parsing rules. The first matching period is used; repairs are applied in order."""

    rewrites: tuple[Rewrite, ...]
    amount_pattern: str
    periods: tuple[PayPeriod, ...]
    repairs: tuple[RepairRule, ...]
    annual_amount: str


def _replace_literals(literals: list[str], replacement: str) -> Rewrite:
    return partial(
        reduce,
        lambda text, literal: f"replace({text}, '{literal}', '{replacement}')",
        literals,
    )


def _replace_regex(pattern: str, replacement: str) -> Rewrite:
    return lambda text: f"regexp_replace({text}, r'{pattern}', '{replacement}')"


def _lower_case(text: str) -> str:
    return f"lower({text})"


def _explicit_period(name: str, multiplier: int, marker: str, below: int) -> PayPeriod:
    condition = f"contains(salary_formatted, '{marker}') AND _typical < {below}"
    return PayPeriod(name, multiplier, condition)


def _floor(amount: str) -> str:
    """Build SQL that rounds down and returns a double, as amounts can overflow 64-bit integers."""
    return f"if({amount} < 1e18, double(floor({amount})), {amount})"


_DOLLAR_AMOUNT_PATTERN = rf"\$[{WHITESPACE_CHARS}]?([0-9]+)"
_ANY_AMOUNT_PATTERN = "([0-9]+)"
_MIDPOINT = _floor("(low + high) / 2")

_SCALE_DOWN_PERIOD = PayPeriod("thousand", 0.001, "greatest(low, high) > 1e6")
_DAILY_PERIOD = _explicit_period("day", DAYS_PER_YEAR, "per dy", below=4_000)
_ANNUAL_PERIOD = PayPeriod("year", 1, "true")

STANDARD_RULES = PayRules(
    rewrites=(
        _replace_literals(["to"], "-"),
        _lower_case,
        _replace_literals([","], ""),
        _replace_regex(f"([0-9])[{WHITESPACE_CHARS}]++([0-9])", "$1$2"),
        _replace_literals(HOURLY_ALIASES, "per hr"),
        _replace_literals(DAILY_ALIASES, "per dy"),
        _replace_literals(FORTNIGHTLY_ALIASES, "per fn"),
        _replace_literals(WEEKLY_ALIASES, "per w"),
        _replace_literals(ANNUAL_ALIASES, "per yr"),
        _replace_literals(["k"], "000"),
    ),
    amount_pattern=_DOLLAR_AMOUNT_PATTERN,
    periods=(
        PayPeriod("none", 0, "_typical = 0"),
        _SCALE_DOWN_PERIOD,
        PayPeriod("year", 1, "contains(salary_formatted, 'per yr')"),
        _explicit_period("hour", HOURS_PER_YEAR, "per hr", below=400),
        _DAILY_PERIOD,
        _explicit_period("fortnight", FORTNIGHTS_PER_YEAR, "per fn", below=30_000),
        PayPeriod("hour", HOURS_PER_YEAR, "_typical < 400"),
        PayPeriod("day", DAYS_PER_YEAR, "_typical > 400 AND _typical < 4000"),
        _ANNUAL_PERIOD,
    ),
    repairs=(
        RepairRule(
            "low < high / 1000",
            low="if(high < 1e6, low * 1000, low)",
            high="if(high > 1e6, high / 1000, high)",
        ),
        RepairRule(
            "high < low",
            low="if(low > 1e6, low / 1000, low)",
            high="if(low < 1e6, high * 1000, high)",
        ),
    ),
    annual_amount=_MIDPOINT,
)

_INDEX_AFTER_DAILY_PERIOD = STANDARD_RULES.periods.index(_DAILY_PERIOD) + 1

CORRECTED_RULES = replace(
    STANDARD_RULES,
    rewrites=(
        *STANDARD_RULES.rewrites[:-1],
        _replace_regex(r"(?<=[0-9]\.[0-9])k", "00k"),
        _replace_regex(r"(?<=[0-9]\.[0-9]{2})k", "0k"),
        _replace_regex(r"([0-9])\.([0-9]{3})k", "$1$2"),
        STANDARD_RULES.rewrites[-1],
    ),
    periods=(
        *STANDARD_RULES.periods[:_INDEX_AFTER_DAILY_PERIOD],
        _explicit_period("week", WEEKS_PER_YEAR, "per w", below=20_000),
        *STANDARD_RULES.periods[_INDEX_AFTER_DAILY_PERIOD:],
    ),
    repairs=(
        RepairRule(
            "low = 0 OR high = 0", low="greatest(low, high)", high="greatest(low, high)"
        ),
        RepairRule("low > high AND low < 100 * high", low="high", high="low"),
        *STANDARD_RULES.repairs,
    ),
)

BASIC_RULES = PayRules(
    rewrites=(
        _replace_literals(["to"], "-"),
        _lower_case,
        _replace_literals(["k"], "000"),
        _replace_literals([","], ""),
        _replace_literals(HOURLY_ALIASES[:4], "per hr"),
        _replace_literals(DAILY_ALIASES[:5], "per dy"),
        _replace_literals(FORTNIGHTLY_ALIASES[:5], "per fn"),
    ),
    amount_pattern=_ANY_AMOUNT_PATTERN,
    periods=(
        _SCALE_DOWN_PERIOD,
        _explicit_period("hour", HOURS_PER_YEAR, "per hr", below=999),
        _DAILY_PERIOD,
        _explicit_period("fortnight", FORTNIGHTS_PER_YEAR, "per fn", below=40_000),
        _ANNUAL_PERIOD,
    ),
    repairs=(),
    annual_amount="_typical",
)

RULE_SETS = {
    "standard": STANDARD_RULES,
    "corrected": CORRECTED_RULES,
    "basic": BASIC_RULES,
}


def canonicalize_salary_text(
    adverts: DataFrame, rules: PayRules = STANDARD_RULES, text: str = "job_salary"
) -> DataFrame:
    """Add `salary_formatted`: the text with ranges, periods and thousands in canonical form.

    Replacements also apply inside words. Null and 'Unknown' both map to 'Unknown'.
    """
    text_sql = f"nullif(`{text}`, '{UNKNOWN}')"
    rewritten_sql = reduce(lambda acc, rewrite: rewrite(acc), rules.rewrites, text_sql)
    return adverts.withColumn(
        "salary_formatted", coalesce_unknown(F.expr(rewritten_sql))
    )


def extract_salary_bounds(
    adverts: DataFrame, rules: PayRules = STANDARD_RULES
) -> DataFrame:
    """Add the `low` and `high` bounds parsed from `salary_formatted`, defaulting to 0.

    With no hyphen, both bounds are the first amount. A single hyphen separates the two bounds, and
    an amount below 20 is ignored as a grade or percentage. With multiple hyphens, the range starts
    at the last amount above 20 that is followed by another within a factor of two.
    """
    first_amount = _extract_first_amount("salary_formatted", rules.amount_pattern)
    left = _extract_first_amount(
        "substring_index(salary_formatted, '-', 1)", _DOLLAR_AMOUNT_PATTERN
    )
    right = _extract_first_amount(
        "substring_index(salary_formatted, '-', -1)", _ANY_AMOUNT_PATTERN
    )
    all_amounts = f"regexp_extract_all(salary_formatted, r'{rules.amount_pattern}', 1)"
    amounts = f"""
        CASE _hyphens
            WHEN 0 THEN array_repeat({first_amount}, 2)
            WHEN 1 THEN transform(array({left}, {right}), amount -> if(amount < 20, 0, amount))
            ELSE filter(cast({all_amounts} AS array<double>), amount -> amount > 20)
        END"""
    bounds = f"if(_hyphens < 2, _amounts, coalesce({_find_last_close_pair('_amounts')}, array(0D, 0D)))"
    return (
        adverts.withColumn(
            "_hyphens", F.expr("size(split(salary_formatted, '-', 3)) - 1")
        )
        .withColumn("_amounts", F.expr(amounts))
        .withColumn("_bounds", F.expr(bounds))
        .withColumns({"low": F.expr("_bounds[0]"), "high": F.expr("_bounds[1]")})
        .drop("_hyphens", "_amounts", "_bounds")
    )


def _extract_first_amount(text: str, pattern: str) -> str:
    """Build SQL for the first amount, or 0 if none. Prepending '0' avoids a costly failed cast."""
    return f"double(concat('0', regexp_extract({text}, r'{pattern}', 1)))"


def _find_last_close_pair(amounts: str) -> str:
    """Build SQL for the last amount with a later one within a factor of two, and its first match."""
    later_amounts = f"slice({amounts}, place + 2, size({amounts}))"
    first_match = f"get(filter({later_amounts}, other -> amount < 2 * other AND other < 2 * amount), 0)"
    pairs = f"transform({amounts}, (amount, place) -> array(amount, {first_match}))"
    return f"try_element_at(filter({pairs}, pair -> pair[1] IS NOT NULL), -1)"


def infer_pay_period(adverts: DataFrame, rules: PayRules = STANDARD_RULES) -> DataFrame:
    """Add the `pay_period` of the bounds and the `multiplier` that annualizes them."""
    return _with_pay_period(adverts, rules).drop("_typical")


def _with_pay_period(adverts: DataFrame, rules: PayRules) -> DataFrame:
    typical_amount = f"if(low > 0 AND high > 0, {_MIDPOINT}, greatest(low, high))"
    name_cases = " ".join(f"WHEN {p.condition} THEN '{p.name}'" for p in rules.periods)
    multiplier_cases = " ".join(
        f"WHEN {p.condition} THEN {p.multiplier}D" for p in rules.periods
    )
    return adverts.withColumn("_typical", F.expr(typical_amount)).withColumns(
        {
            "pay_period": F.expr(f"CASE {name_cases} END"),
            "multiplier": F.expr(f"CASE {multiplier_cases} END"),
        }
    )


def repair_salary_scale(
    adverts: DataFrame, rules: PayRules = STANDARD_RULES
) -> DataFrame:
    """Rescale mismatched `low` and `high` bounds, as in '$120 - $140k' or '$130k - 150'."""
    for repair in rules.repairs:
        adverts = adverts.withColumns(
            {
                "low": F.expr(f"if({repair.condition}, {repair.low}, low)"),
                "high": F.expr(f"if({repair.condition}, {repair.high}, high)"),
            }
        )
    return adverts


def normalize_salaries(
    adverts: DataFrame, rules: PayRules = STANDARD_RULES, text: str = "job_salary"
) -> DataFrame:
    """Add `PAY_COLUMNS` and `salary_formatted`. If no amount is found, pay is 0, never null."""
    bounds_df = extract_salary_bounds(
        canonicalize_salary_text(adverts, rules, text), rules
    )
    repaired_df = repair_salary_scale(_with_pay_period(bounds_df, rules), rules)
    annualized_df = repaired_df.withColumn(
        "per_annum", F.expr(f"{rules.annual_amount} * multiplier")
    )
    return with_columns_evaluated_once(
        annualized_df,
        pay_min=F.expr("low * multiplier"),
        pay_max=F.expr("high * multiplier"),
        per_annum=F.col("per_annum"),
        per_hour=F.expr(_floor(f"per_annum / {HOURS_PER_YEAR}")),
        per_day=F.expr(_floor(f"per_annum / {DAYS_PER_YEAR}")),
        salary_formatted=F.col("salary_formatted"),
    ).drop("low", "high", "_typical", "pay_period", "multiplier")


def compare_pay_rules(
    adverts: DataFrame, rules: PayRules, baseline: PayRules = STANDARD_RULES
) -> DataFrame:
    """Add pay columns using `rules`, and a `changed` flag if annual pay differs from `baseline`."""
    baseline_df = normalize_salaries(adverts, baseline).withColumnRenamed(
        "per_annum", "_before"
    )
    is_changed = F.expr("abs(per_annum - _before) > 0.5 AND per_annum != _before")
    return (
        normalize_salaries(baseline_df, rules)
        .withColumn("changed", is_changed)
        .drop("_before")
    )
