"""Business reports: rankings, cross-tabs, series, subtotals, estimates and forecasts."""
