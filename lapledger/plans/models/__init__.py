"""Modeling jobs: entity resolution, lap time imputation, probability estimation and anomaly detection."""
