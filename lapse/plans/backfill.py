"""Backfill of the five stored feature families for several (spine, cutoff) pairs.

Families that share an input are computed together, for all spines at once: the payment
families of every cutoff come out of one window over the payments, the usage families out of one
conditional aggregate over the logs. However many user lists there are, each input is scanned
once for the features, and its user ids once more to find users who need a split. The per-user
rows are written to a staging folder (cutting the lineage), and each missing family is stored
from them. Stored snapshots are skipped, so a rerun after a stop finishes only what is missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators import payments as P
from lapse.operators import usage as U
from lapse.plans.families import family_params, feature_store, spine_users
from lapse.session import run_folder
from lapse.sources.files import remove_own_folder
from lapse.sources.snapshots import FeatureStore
from lapse.sources.tables import read_table

PAYMENT_FAMILIES = ("transaction_features", "transaction_dynamics")
USAGE_WINDOWS = {"usage_month_features": U.MONTH_WINDOWS,
                 "usage_week_features": U.WEEK_WINDOWS,
                 "usage_year_features": U.YEAR_WINDOWS}
FAMILIES = PAYMENT_FAMILIES + tuple(USAGE_WINDOWS)


def _stage(spark: SparkSession, df: DataFrame, name: str) -> tuple[DataFrame, str]:
    path = f"{run_folder(spark, 'backfill')}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path), path


def store_missing(spark: SparkSession, data_dir: str, spines: dict[str, dt.date],
                  families=FAMILIES, store: FeatureStore | None = None) -> None:
    """Builds and stores those of ``families`` that the store lacks for each spine at its cutoff.
    One pass over the payments and one over the logs serve all spines."""
    store = store or feature_store(spark)
    params = {spine: family_params(spark, data_dir, spine) for spine in spines}
    missing = {spine: [f for f in families if not store.has(f, cutoff, params[spine])] for spine, cutoff in spines.items()}
    lacking = {spine: cutoff for spine, cutoff in spines.items() if set(PAYMENT_FAMILIES) & set(missing[spine])}
    if lacking:
        rows, path = _stage(spark, _payment_rows(spark, data_dir, lacking), "payments")
        first = 3 + sum(len(f.outputs) for f in P.transaction_feature_families(F.col("cutoff")))
        columns = {"transaction_features": rows.columns[3:first], "transaction_dynamics": rows.columns[first:]}
        for spine, cutoff in lacking.items():
            for fam in set(PAYMENT_FAMILIES) & set(missing[spine]):
                own = rows.where(F.col("spine") == spine).select("msno", *columns[fam])
                store.write(own, fam, cutoff, params[spine])
        remove_own_folder(spark, path)
    lacking = {spine: cutoff for spine, cutoff in spines.items() if set(USAGE_WINDOWS) & set(missing[spine])}
    if lacking:
        rows, path = _stage(spark, _usage_rows(spark, data_dir, lacking, missing), "usage")
        for spine, cutoff in lacking.items():
            own = rows.join(spine_users(spark, data_dir, spine), "msno", "left_semi")
            for fam in set(USAGE_WINDOWS) & set(missing[spine]):
                names = tuple(f"{spine}__{w[0]}_" for w in USAGE_WINDOWS[fam])
                columns = [F.col(c).alias(c.removeprefix(f"{spine}__")) for c in rows.columns if c.startswith(names)]
                store.write(own.select("msno", *columns), fam, cutoff, params[spine])
        remove_own_folder(spark, path)


def _payment_rows(spark: SparkSession, data_dir: str, spines: dict[str, dt.date]) -> DataFrame:
    """msno, spine, cutoff and both payment families, one row per spine and user."""
    users = None
    for spine, cutoff in spines.items():
        own = spine_users(spark, data_dir, spine).select("msno", F.lit(spine).alias("spine"), F.lit(cutoff).alias("cutoff"))
        users = own if users is None else users.unionByName(own)
    events = P.payment_events(read_table(spark, data_dir, "payments"), max(spines.values()))
    at = F.col("cutoff")
    return P.payment_features(users, events, P.transaction_feature_families(at) + P.transaction_dynamics_families(at),
                              cutoffs=tuple(sorted(set(spines.values()))))


def _usage_rows(spark: SparkSession, data_dir: str, spines: dict[str, dt.date], missing: dict[str, list[str]]) -> DataFrame:
    """The missing usage statistics of all spines per user of any. Every spine's windows are counted
    back from the earliest cutoff, so those of a later one may end after it."""
    base, windows, users = min(spines.values()), [], None
    for spine, cutoff in spines.items():
        later = (cutoff - base).days
        windows += [(f"{spine}__{name}", start - later, end - later) for fam in USAGE_WINDOWS if fam in missing[spine]
                    for name, start, end in USAGE_WINDOWS[fam]]
        own = spine_users(spark, data_dir, spine)
        users = own if users is None else users.union(own)
    return U.usage_window_stats(users.distinct(), read_table(spark, data_dir, "user_logs"), base, tuple(windows))


def backfill_families(spark: SparkSession, data_dir: str, spines: dict[str, dt.date],
                      store: FeatureStore | None = None) -> DataFrame:
    """Stores every missing family for each spine at its cutoff and returns, per family and
    cutoff, the stored rows and feature count."""
    store = store or feature_store(spark)
    store_missing(spark, data_dir, spines, FAMILIES, store)
    out = None
    for spine, cutoff in spines.items():
        for fam in FAMILIES:
            rows = store.read(fam, cutoff, family_params(spark, data_dir, spine))
            summary = rows.agg(F.count("*").alias("rows")).select(
                F.lit(fam).alias("family"), F.lit(cutoff).alias("cutoff"), "rows",
                F.lit(len(rows.columns) - 1).alias("features"))
            out = summary if out is None else out.unionByName(summary)
    return out
