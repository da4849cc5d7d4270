"""marquee: a Spark-native toolkit for user, item and rating data.

It loads delimited deliveries into typed tables, profiles them, derives
model features, cuts reproducible train/test splits and fits baseline
recommenders.  Every job is a DataFrame plan, so the same code runs on a
laptop session and on a large cluster.
"""

__all__ = ["session"]
