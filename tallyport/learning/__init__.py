"""Machine learning models for imputation, segmentation, anomaly detection and record linkage."""
