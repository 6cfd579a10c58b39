"""Sales-planning analytics on Spark: forecasts, account risk, alerts and a data warehouse."""

from quarterlight.policy import DEFAULT_POLICY, Policy

__all__ = ["DEFAULT_POLICY", "Policy"]
__version__ = "0.1.0"
