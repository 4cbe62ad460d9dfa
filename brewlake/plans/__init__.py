"""Composite plans: silver and gold builds, run bookkeeping, history, dashboards, full runs."""
