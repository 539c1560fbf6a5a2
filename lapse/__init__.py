"""lapse: point-in-time churn analytics for subscription services on Spark.

From payment events, daily usage logs and member profiles, the library builds one row of
features per customer as of a cutoff date, profiles the inputs, prunes uninformative
features, draws class-balanced training bags, and trains and scores gradient-boosted churn
models with a fallback for customers without history. Everything is a DataFrame transform;
``lapse.plans.jobs`` wires the transforms into runnable jobs over a folder of tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
