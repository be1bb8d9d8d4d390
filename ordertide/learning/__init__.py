"""Prediction, segmentation and forecasting models trained on order data."""
