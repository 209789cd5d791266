"""Preprocessing, learners, cross-validation, tuning and the saved production model."""
