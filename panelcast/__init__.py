"""panelcast: Spark-native analytics for (area, year) indicator panels.

The library turns raw indicator deliveries into a validated wide panel, derives
lag and rolling features, forecasts every series at once, backtests pooled
regressors, projects what-if scenarios, segments areas, audits stored forecasts
for bias and turns news text into yearly signals.  Every operator is a plain
function from DataFrames to a DataFrame, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
