"""The five stored feature families and how each is built from the input tables.

A family is built for one spine (the users of ``churn_train`` or ``churn_score``) at one
cutoff and kept in the feature store under the session's shared folder, keyed by family,
cutoff, spine and the state of the input files, so features follow their input.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lapse.operators import payments as P
from lapse.operators import usage as U
from lapse.session import store_folder
from lapse.sources.files import file_states
from lapse.sources.snapshots import FeatureStore
from lapse.sources.tables import read_table, table_path

# The standard cutoffs: features for training as of the end of January 2017, for scoring
# as of the end of February 2017.
TRAIN_CUTOFF = dt.date(2017, 1, 31)
SCORE_CUTOFF = dt.date(2017, 2, 28)

SPINES = {"churn_train": TRAIN_CUTOFF, "churn_score": SCORE_CUTOFF}

# Part of every snapshot key: raise it whenever a family's definition changes, so stored
# snapshots of an earlier definition are never returned.
FEATURE_VERSION = 2


def spine_users(spark: SparkSession, data_dir: str, table: str = "churn_train") -> DataFrame:
    """Distinct users of a labelled or scoring list."""
    return read_table(spark, data_dir, table).select("msno").distinct()


def build_transaction_features(payments: DataFrame, logs: DataFrame, spine: DataFrame, cutoff) -> DataFrame:
    """The 54 payment-history features per spine user."""
    return P.payment_features(spine, P.payment_events(payments, cutoff),
                              P.transaction_feature_families(cutoff))


def build_transaction_dynamics(payments: DataFrame, logs: DataFrame, spine: DataFrame, cutoff) -> DataFrame:
    """The 32 payment-sequence features per spine user (no zero-fill)."""
    return P.payment_features(spine, P.payment_events(payments, cutoff),
                              P.transaction_dynamics_families(cutoff))


def _usage(windows) -> Callable:
    def build(payments: DataFrame, logs: DataFrame, spine: DataFrame, cutoff) -> DataFrame:
        return U.usage_window_stats(spine, logs, cutoff, windows)
    return build


BUILDERS: dict[str, Callable] = {
    "transaction_features": build_transaction_features,
    "transaction_dynamics": build_transaction_dynamics,
    "usage_month_features": _usage(U.MONTH_WINDOWS),
    "usage_week_features": _usage(U.WEEK_WINDOWS),
    "usage_year_features": _usage(U.YEAR_WINDOWS),
}


def feature_store(spark: SparkSession) -> FeatureStore:
    """The store under the session's shared folder."""
    return FeatureStore(spark, store_folder(spark, "features"))


def input_state(spark: SparkSession, data_dir: str, *tables: str) -> list[str]:
    """The files behind the tables; part of every key, so that a changed table is read anew."""
    return [state for name in tables for state in file_states(spark, table_path(data_dir, name))]


def family_params(spark: SparkSession, data_dir: str, spine: str) -> dict:
    return {"spine": spine, "inputs": input_state(spark, data_dir, "payments", "user_logs", spine), "version": FEATURE_VERSION}


def stored_family(spark: SparkSession, data_dir: str, family: str, spine: str = "churn_train",
                  cutoff: dt.date | None = None, store: FeatureStore | None = None,
                  payments: DataFrame | None = None, logs: DataFrame | None = None) -> DataFrame:
    """A feature family for a spine, read from the store, or built and stored when absent."""
    cutoff = cutoff or SPINES[spine]
    store = store or feature_store(spark)

    def build() -> DataFrame:
        pay = payments if payments is not None else read_table(spark, data_dir, "payments")
        log = logs if logs is not None else read_table(spark, data_dir, "user_logs")
        return BUILDERS[family](pay, log, spine_users(spark, data_dir, spine), cutoff)

    rows, _ = store.get_or_build(family, cutoff, family_params(spark, data_dir, spine), build)
    return rows
