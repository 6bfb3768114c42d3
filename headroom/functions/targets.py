"""Bid targets: cost per conversion (CPA) and conversion value per cost (ROAS).

Campaigns and portfolio strategies store each target in two columns: one for the target-based
bidding type and one for the maximising type that uses it as a constraint. `prefix` is the column
name prefix: `campaign` or `bidding_strategy`.
"""

from headroom.functions.numbers import first_nonzero, micros, number, micros_to_units

# The column suffixes of each target, in order of precedence.
_CPA_SUFFIXES = (
    "target_cpa_target_cpa_micros",
    "maximize_conversions_target_cpa_micros",
)
_ROAS_SUFFIXES = ("target_roas_target_roas", "maximize_conversion_value_target_roas")


def target_columns(prefix: str) -> list[str]:
    return [f"{prefix}_{suffix}" for suffix in (*_CPA_SUFFIXES, *_ROAS_SUFFIXES)]


def target_cpa(prefix: str) -> str:
    return micros_to_units(
        first_nonzero(*(micros(f"{prefix}_{suffix}") for suffix in _CPA_SUFFIXES))
    )


def target_roas(prefix: str) -> str:
    return first_nonzero(*(number(f"{prefix}_{suffix}") for suffix in _ROAS_SUFFIXES))


def effective_target(metric: str) -> str:
    """Return the portfolio strategy's "Cpa" or "Roas" target, falling back to the campaign's."""
    return f"coalesce(target{metric}, campaignTarget{metric})"
