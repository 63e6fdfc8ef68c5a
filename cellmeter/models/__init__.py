"""Churn, fraud, load and usage models. Events are aggregated into features in Spark before model fitting."""
