"""Segmentation, prediction, recommendation and anomaly detection models for warehouse data."""
