"""Billing models: imputation, risk scoring, forecasting, segmentation and anomaly detection."""
