"""Models fitted on orders: outlier limits, imputation, volume forecasting, segmentation and anomaly detection."""
