"""Models trained on warehouse data: expected pay, overtime, attrition, segmentation and anomaly detection."""
