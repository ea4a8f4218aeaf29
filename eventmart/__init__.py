"""eventmart: a Spark-native daily batch pipeline for code-hosting activity archives.

Hourly gzip JSON archives are split into partitioned stage tables, loaded into a star
schema (three SCD type-1 dimensions, an event fact partitioned by load day and event day,
and a daily aggregate), and queried for timelines and rankings.  Every step is a
DataFrame plan that Catalyst optimizes; nothing passes whole through the driver.
"""

__version__ = "0.1.0"
