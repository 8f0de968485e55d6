"""Prediction, forecasting and matching models for workload planning."""
