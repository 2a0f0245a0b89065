"""matchlab: football match analytics and outcome prediction on Spark.

The library turns delivered season files into a typed match table, derives
market, form, season, venue, head-to-head and Elo features, trains and
calibrates home/draw/away models with MLlib, and evaluates stored forecasts.
Every step is a DataFrame -> DataFrame function, so many leagues and seasons
are processed at once on a cluster.
"""

__version__ = "0.1.0"
