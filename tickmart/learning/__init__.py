"""Models fitted to market history: forecasting, segmentation, and regime and anomaly detection."""
