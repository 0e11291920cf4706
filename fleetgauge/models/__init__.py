"""Workload, forecasting, incident and anomaly models trained on historical samples."""
