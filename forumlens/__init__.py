"""forumlens: Spark jobs for the data of a mathematics question-and-answer forum.

The library loads the forum's XML dumps into typed tables, measures the length
and math density of posts, builds per-user activity features, describes how
reputation is spread and how quickly answers collect upvotes, and fits and
evaluates a logistic model of top users. Every job is a DataFrame or MLlib plan
that runs on a cluster; only coefficient-sized results reach the driver.
"""

__all__ = ["config", "schemas"]
