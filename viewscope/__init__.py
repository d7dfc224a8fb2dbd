"""viewscope: Spark-native analytics for subscription-TV viewership.

Joins viewing sessions to subscriber profiles, cleans them into one session-grain
table, audits the raw inputs, and reports who watches, when and what.
"""

__version__ = "0.1.0"
