"""Models fitted to sales history: forecasts, probability estimates, profiles and policy tuning."""
