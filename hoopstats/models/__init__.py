"""Analytic models: functions that transform game-log DataFrames into a result DataFrame."""
