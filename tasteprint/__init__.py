"""tasteprint: per-user topic profiles from viewing history, built on Spark DataFrames.

The package turns a viewing-history table, a movie/TV catalog and an editorial
topic list into each user's top content tags and people, with three models
(TF-IDF, Recency TF-IDF and implicit-feedback ALS) that share one output
schema.  Every function takes and returns DataFrames; nothing runs on import.
"""

__version__ = "0.1.0"
