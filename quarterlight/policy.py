"""Business factors and thresholds defined by the planning team."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    """Business rules for forecasting, risk scoring and alerting.

    Derive a variant with ``dataclasses.replace(DEFAULT_POLICY, conversion_factor=0.1)``.
    """

    # Fraction of the open weighted pipeline expected to book within the quarter.
    conversion_factor: float = 0.08

    # Thresholds for flagging a contract renewal as at risk.
    low_satisfaction_below: float = 76
    many_tickets_from: int = 12
    renewal_horizon_days: int = 120

    # Weights, in points, of the four components of an account's risk score.
    commit_weight: float = 40
    slippage_weight: float = 12
    ticket_weight: float = 18
    satisfaction_weight: float = 30

    # Minimum risk scores (inclusive) for escalation and for a recovery plan.
    escalate_from: float = 62
    recover_from: float = 44

    # Forecast gaps above this threshold trigger a high-severity alert.
    high_gap_above_usd: float = 400_000


DEFAULT_POLICY = Policy()
