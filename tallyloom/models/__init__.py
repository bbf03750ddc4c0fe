"""Churn prediction and customer segmentation on Spark MLlib."""
