"""Spark-native film and TV catalog engine.

Raw metadata documents become validated catalog tables (titles, people, genres,
cast links and comments), and catalog questions (shelves, search, browse,
details, credits, recommendations, comment threads) are answered as lazy
DataFrame plans that Catalyst optimizes and Spark runs at any scale.
"""

__all__ = ["session", "schemas"]
