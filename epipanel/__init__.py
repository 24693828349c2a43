"""epipanel: daily public-health panel analytics on Spark.

Composable DataFrame functions over tables keyed by location and date:
fatality and per-head rates, running totals, rankings, continent summaries,
latest-date snapshots, socioeconomic comparisons, feed loading and the
regional report stream.
"""
