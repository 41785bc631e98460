"""Query plans: functions from input DataFrames to result DataFrames."""
