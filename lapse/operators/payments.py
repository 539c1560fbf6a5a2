"""Payment-history features per user as of a cutoff date.

Every family is a set of aggregate expressions over one user's payment events plus the output
expressions applied after the spine join (where the fill policy lives). ``payment_features``
fuses any number of families into one pass: the events are shuffled once on ``msno``, sorted
once by ``(transaction_date, seq)`` for the sequence features, and aggregated once, so the
per-user window and the ``groupBy`` share a single exchange.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.columns import differs, flag, nullif_zero, ratio, same
from lapse.functions.dates import as_date, cutoff_day, date_key, days_before, is_month_end, is_month_start, parse_int_date
from lapse.operators.keys import hot_keys, key_filter
from lapse.session import shared_dir

KEY = "msno"

# The payment fields the features summarise, in feature-column order.
FIELDS = ("payment_method_id", "payment_plan_days", "plan_list_price", "actual_amount_paid")

# Same-day events are ordered by the source record number, never by file order.
ORDER = ("transaction_date", "seq")

PAYMENT_COLUMNS = ("msno", "payment_method_id", "payment_plan_days", "plan_list_price",
                   "actual_amount_paid", "is_auto_renew", "transaction_date",
                   "membership_expire_date", "is_cancel", "seq")


def typed_payments(payments: DataFrame) -> DataFrame:
    """Payments with both ``yyyyMMdd`` dates typed as DATE (impossible dates become NULL)."""
    return payments.select(*[
        parse_int_date(c).alias(c) if c in ("transaction_date", "membership_expire_date") else F.col(c)
        for c in PAYMENT_COLUMNS])


def payments_as_of(payments: DataFrame, cutoff) -> DataFrame:
    """Typed payment rows dated on or before the cutoff, repeated records included.

    The integer-date predicate reaches the Parquet scan; the typed predicate then drops rows
    whose date is not a real day.
    """
    t = as_date(cutoff)
    raw = payments.where(F.col("transaction_date") <= F.lit(date_key(t)))
    return typed_payments(raw).where(F.col("transaction_date") <= F.lit(t))


# Events that one task should hold at most on average. Sorting them and gathering their neighbours
# takes about 3 KB of memory each.
EVENTS_PER_TASK = 200_000


def distinct_records(payments: DataFrame, rows: int) -> DataFrame:
    """One row per source record, dealt out so that tasks stay small however many ``rows`` there are.
    Copies repeat ``seq`` and every value, so ``(msno, seq)`` keys a record; hashing on ``msno`` alone
    lets the later per-user window and aggregate reuse this shuffle."""
    parts = max(payments.sparkSession.sparkContext.defaultParallelism, -(-rows // EVENTS_PER_TASK))
    return payments.repartition(parts, KEY).dropDuplicates([KEY, "seq"])


def payment_events(payments: DataFrame, cutoff) -> DataFrame:
    """The events the features see: typed rows as of the cutoff. Repeated records are
    removed by ``payment_features`` on the way to each user's aggregate."""
    return payments_as_of(payments, cutoff)


def _order() -> Column:
    return F.struct(*[F.col(c) for c in ORDER])


def _row() -> Column:
    """The whole event as one struct, so a neighbouring event can be carried as one value."""
    return F.struct(*[F.col(c) for c in PAYMENT_COLUMNS])


def _complete(row: Column) -> Column:
    cond = row.isNotNull()
    for c in PAYMENT_COLUMNS:
        cond = cond & row[c].isNotNull()
    return cond


def sequence_columns(columns: list[str], fields=FIELDS) -> list[Column]:
    """The event's own columns plus what the sequence features need from its previous
    (``_p1``) and second-previous (``_p2``) event of the same user, given as structs."""
    p1, p2 = F.col("_p1"), F.col("_p2")
    cols = [F.col(c) for c in columns]
    cols += [p1.isNotNull().alias("has_prev"), p2.isNotNull().alias("has_prev2"),
             _complete(_row()).alias("complete"),
             F.when(p1.isNotNull(), _complete(p1)).alias("prev_complete"),
             p1["transaction_date"].alias("prev_transaction_date"),
             p1["membership_expire_date"].alias("prev_membership_expire_date")]
    for f in fields:
        cols += [p1[f].alias(f"prev_{f}"), p2[f].alias(f"prev2_{f}")]
    return cols


def with_sequence(events: DataFrame, fields=FIELDS) -> DataFrame:
    """Adds, per event, the previous and second-previous event of the same user."""
    w = Window.partitionBy(KEY).orderBy(*ORDER)
    lagged = events.select(*events.columns, F.lag(_row(), 1).over(w).alias("_p1"),
                           F.lag(_row(), 2).over(w).alias("_p2"))
    return lagged.select(*sequence_columns(events.columns, fields))


@dataclass
class Family:
    """One feature family: aggregates over a user's events and the outputs after the join."""

    name: str
    aggs: dict[str, Column]
    outputs: list[Column]
    needs_sequence: bool = False


def _a(name: str) -> Column:
    return F.col(f"a_{name}")


def _zero(name: str) -> Column:
    return F.coalesce(_a(name), F.lit(0)).alias(name)


def transaction_counts() -> Family:
    """Counted events (non-NULL ``is_cancel``), cancels, non-cancels, auto-renew and not."""
    aggs = {
        "trans_all_time": F.count("is_cancel"),
        "trans_cancel_time": F.count_if(F.col("is_cancel") == 1),
        "trans_no_cancel_time": F.count_if(F.col("is_cancel") == 0),
        "is_auto_renew_count": F.count_if(F.col("is_auto_renew") == 1),
        "not_auto_renew_count": F.count_if(F.col("is_auto_renew") == 0),
    }
    return Family("transaction_counts", aggs, [_zero(n) for n in aggs])


def plan_days_stats() -> Family:
    """Largest, smallest and exact median plan length; 0 without events."""
    aggs = {
        "trans_plan_days_max": F.max("payment_plan_days"),
        "trans_plan_days_min": F.min("payment_plan_days"),
        "trans_plan_days_median": F.median("payment_plan_days"),
    }
    return Family("plan_days_stats", aggs, [_zero(n) for n in aggs])


def field_max_and_mode(fields=FIELDS, with_mode: bool = False) -> Family:
    """``max_count_<f>``: the largest value of each field (the established feature name,
    not a count). With ``with_mode``, ``mode_<f>`` is the most frequent value, lowest on ties."""
    aggs = {f"max_count_{f}": F.max(f) for f in fields}
    if with_mode:
        aggs.update({f"mode_{f}": F.mode(f, True) for f in fields})
    return Family("field_max_and_mode", aggs, [_zero(n) for n in aggs])


def first_transaction_age(cutoff) -> Family:
    """Days from the first event to the cutoff; 0 without events."""
    aggs = {"tran_start_to_end": days_before(cutoff, F.min("transaction_date"))}
    return Family("first_transaction_age", aggs, [_zero("tran_start_to_end")])


RECENCY_CONDITIONS = (
    ("last_cancel_to_end", "is_cancel", 1),
    ("last_no_cancel_to_end", "is_cancel", 0),
    ("last_auto_to_end", "is_auto_renew", 1),
    ("last_no_auto_to_end", "is_auto_renew", 0),
)


def conditional_recency(cutoff, never=0) -> Family:
    """Days from the last event meeting each condition to the cutoff.

    Without such an event the value is ``never``: 0 by default, the same as an event on the
    cutoff day; pass ``None`` to keep NULL.
    """
    aggs = {name: days_before(cutoff, F.max(F.when(F.col(c) == v, F.col("transaction_date"))))
            for name, c, v in RECENCY_CONDITIONS}
    outputs = [(_zero(n) if never == 0 else F.coalesce(_a(n), F.lit(never)).alias(n))
               for n in aggs]
    return Family("conditional_recency", aggs, outputs)


def month_boundary_counts() -> Family:
    """Events whose event or expiry date is the first or last day of its month."""
    aggs = {
        "trans_is_month_start": F.count_if(is_month_start("transaction_date")),
        "trans_is_month_end": F.count_if(is_month_end("transaction_date")),
        "exp_is_month_start": F.count_if(is_month_start("membership_expire_date")),
        "exp_is_month_end": F.count_if(is_month_end("membership_expire_date")),
    }
    return Family("month_boundary_counts", aggs, [_zero(n) for n in aggs])


def transaction_shares() -> Family:
    """Shares of the counts over counted events; NULL without counted events."""
    counts = transaction_counts().aggs | month_boundary_counts().aggs
    total = F.coalesce(_a("trans_all_time"), F.lit(0))

    def share(name: str, out: str) -> Column:
        return ratio(F.coalesce(_a(name), F.lit(0)), total).alias(out)

    outputs = [share("is_auto_renew_count", "is_autonew_freq"),
               share("not_auto_renew_count", "not_autonew_freq"),
               share("trans_cancel_time", "cancel_freq"),
               share("trans_no_cancel_time", "no_cancel_freq")]
    outputs += [share(c, f"{c}_freq") for c in month_boundary_counts().aggs]
    outputs.append(flag(total != F.coalesce(_a("trans_no_cancel_time"), F.lit(0))).alias("exist_cancel"))
    return Family("transaction_shares", counts, outputs)


def first_and_latest(fields=FIELDS) -> Family:
    """Each field on the user's first and last event; 0 for NULL or without events."""
    aggs = {f"start_{f}": F.min_by(f, _order()) for f in fields}
    aggs.update({f"latest_{f}": F.max_by(f, _order()) for f in fields})
    return Family("first_and_latest", aggs, [_zero(n) for n in aggs])


def recent_change_flags(fields=FIELDS) -> Family:
    """Whether each field changed among the user's last three events (1 = the latest)."""
    aggs, outputs = {}, []
    for f in fields:
        cur, p1, p2 = F.col(f), F.col(f"prev_{f}"), F.col(f"prev2_{f}")
        last = F.struct(
            (F.col("has_prev") & differs(cur, p1)).alias("c12"),
            (F.col("has_prev2") & differs(cur, p2)).alias("c13"),
            (F.col("has_prev2") & differs(p1, p2)).alias("c23"))
        aggs[f"recent_{f}"] = F.max_by(last, _order())
        parts = [F.coalesce(_a(f"recent_{f}")[k], F.lit(False)) for k in ("c12", "c13", "c23")]
        outputs += [flag(parts[0]).alias(f"last_{f}_12_change"),
                    flag(parts[1]).alias(f"last_{f}_13_change"),
                    flag(parts[2]).alias(f"last_{f}_23_change"),
                    flag(parts[0] | parts[1] | parts[2]).alias(f"last_{f}_123_exist_change")]
    return Family("recent_change_flags", aggs, outputs, needs_sequence=True)


def latest_date_flags(cutoff) -> Family:
    """Month-boundary flags of the latest event date and the latest known expiry date.

    Without any valid expiry date the cutoff stands in; without events all four are NULL.
    """
    aggs = {"trans_date_max": F.max("transaction_date"),
            "exp_date_max": F.max("membership_expire_date")}
    has_rows = _a("trans_date_max").isNotNull()
    exp = F.coalesce(_a("exp_date_max"), cutoff_day(cutoff))
    outputs = [F.when(has_rows, flag(is_month_start(_a("trans_date_max")))).alias("trans_date_max_is_month_start"),
               F.when(has_rows, flag(is_month_end(_a("trans_date_max")))).alias("trans_date_max_is_month_end"),
               F.when(has_rows, flag(is_month_start(exp))).alias("exp_date_max_is_month_start"),
               F.when(has_rows, flag(is_month_end(exp))).alias("exp_date_max_is_month_end")]
    return Family("latest_date_flags", aggs, outputs)


def _count_pair(eq_name: str, noeq_name: str, eq_out: str, noeq_out: str,
                eq_freq: str, noeq_freq: str, order_eq_first: bool, zero_fill: bool) -> list[Column]:
    eq, noeq = _a(eq_name), _a(noeq_name)
    if zero_fill:
        eq, noeq = F.coalesce(eq, F.lit(0)), F.coalesce(noeq, F.lit(0))
    else:
        eq, noeq = nullif_zero(eq), nullif_zero(noeq)
    total = eq + noeq
    cols = [eq.alias(eq_out), noeq.alias(noeq_out), ratio(eq, total).alias(eq_freq),
            ratio(noeq, total).alias(noeq_freq)]
    if order_eq_first:
        return cols
    return [cols[1], cols[0], cols[3], cols[2]]


def price_agreement(zero_fill: bool = False) -> Family:
    """Events that paid exactly the list price, the others, and the share of each.

    A zero count is NULL and the shares are NULL unless both counts are non-zero (the
    established definition); ``zero_fill`` gives 0 counts and true shares instead.
    """
    aggs = {"plan_actual_equal": F.count_if(same(F.col("plan_list_price"), F.col("actual_amount_paid"))),
            "plan_actual_noequal": F.count_if(differs(F.col("plan_list_price"), F.col("actual_amount_paid")))}
    outputs = _count_pair("plan_actual_equal", "plan_actual_noequal", "plan_actual_equal_count",
                          "plan_actual_noequal_count", "plan_actual_equal_count_freq",
                          "plan_actual_noequal_count_freq", True, zero_fill)
    return Family("price_agreement", aggs, outputs)


def change_counts(fields=FIELDS, zero_fill: bool = False) -> Family:
    """Consecutive event pairs of one user whose field differs or agrees, with shares.

    ``n`` events give ``n - 1`` pairs. Zero counts are NULL unless ``zero_fill``.
    """
    aggs, outputs = {}, []
    for f in fields:
        cur, prev = F.col(f), F.col(f"prev_{f}")
        aggs[f"{f}_noeq"] = F.count_if(F.col("has_prev") & differs(cur, prev))
        aggs[f"{f}_eq"] = F.count_if(F.col("has_prev") & same(cur, prev))
        outputs += _count_pair(f"{f}_eq", f"{f}_noeq", f"{f}_eq_count", f"{f}_noeq_count",
                               f"{f}_eq_freq", f"{f}_noeq_freq", False, zero_fill)
    return Family("change_counts", aggs, outputs, needs_sequence=True)


GAP_COLUMNS = ("transaction_date", "membership_expire_date")


def date_gap_stats(date_cols=GAP_COLUMNS) -> Family:
    """Largest, smallest, mean and median day gap between consecutive complete events.

    A pair counts only when neither event has a NULL in any column. Gaps follow event
    order, so expiry gaps can be negative.
    """
    kept = F.col("has_prev") & F.col("complete") & F.coalesce(F.col("prev_complete"), F.lit(False))
    aggs, outputs = {}, []
    for c in date_cols:
        gap = F.when(kept, F.datediff(F.col(c), F.col(f"prev_{c}")))
        aggs.update({f"{c}_max": F.max(gap), f"{c}_min": F.min(gap),
                     f"{c}_mean": F.avg(gap), f"{c}_median": F.median(gap)})
        outputs += [_a(f"{c}_{s}").alias(f"{c}_{s}") for s in ("max", "min", "mean", "median")]
    return Family("date_gap_stats", aggs, outputs, needs_sequence=True)


# A user with more events than this is "heavy": its sequence is cut into ordered chunks so
# that no single task holds it. Heavy users number at most (events / HOT_EVENTS).
HOT_EVENTS = 1_000_000


def chunked_sequence(events: DataFrame, chunks: int | None = None, fields=FIELDS) -> DataFrame:
    """``with_sequence`` for users too large for one task: events are range-partitioned on
    ``(msno, transaction_date, seq)``, so a user's events form ordered chunks spread over many
    tasks; lags come from inside each chunk, and the first two events of every chunk take
    their predecessors from a per-chunk summary (first two and last two events), which holds
    one row per chunk."""
    chunks = chunks or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(events.sparkSession)
    # The chunk cut is written once, so the chunk bodies and the per-chunk summary agree.
    ranged = (events.repartitionByRange(chunks, KEY, *ORDER)
              .withColumn("_chunk", F.spark_partition_id()).checkpoint())
    w = Window.partitionBy(KEY, "_chunk").orderBy(*ORDER)
    inner = ranged.select(*PAYMENT_COLUMNS, "_chunk", _row().alias("_self"),
                          F.row_number().over(w).alias("_rn"),
                          F.count("*").over(Window.partitionBy(KEY, "_chunk")).alias("_n"),
                          F.lag(_row(), 1).over(w).alias("_p1"), F.lag(_row(), 2).over(w).alias("_p2"))
    summary = inner.groupBy(KEY, "_chunk").agg(
        F.max("_n").alias("_n"),
        F.first(F.when(F.col("_rn") == 1, F.col("_self")), True).alias("_first"),
        F.first(F.when(F.col("_rn") == 2, F.col("_self")), True).alias("_second"),
        F.first(F.when(F.col("_rn") == F.col("_n"), F.col("_self")), True).alias("_last"),
        F.first(F.when(F.col("_rn") == F.col("_n") - 1, F.col("_self")), True).alias("_second_last"))
    cw = Window.partitionBy(KEY).orderBy("_chunk")
    tails = summary.select(
        "_first", "_second", F.lag("_last", 1).over(cw).alias("_prev_last"),
        F.when(F.lag("_n", 1).over(cw) >= 2, F.lag("_second_last", 1).over(cw))
        .otherwise(F.lag("_last", 2).over(cw)).alias("_prev_second"))
    first = tails.select(*[F.col("_first")[c].alias(c) for c in PAYMENT_COLUMNS],
                         F.col("_prev_last").alias("_p1"), F.col("_prev_second").alias("_p2"))
    second = tails.where(F.col("_second").isNotNull()).select(
        *[F.col("_second")[c].alias(c) for c in PAYMENT_COLUMNS],
        F.col("_first").alias("_p1"), F.col("_prev_last").alias("_p2"))
    body = inner.where(F.col("_rn") > 2).select(*PAYMENT_COLUMNS, "_p1", "_p2")
    rows = body.unionByName(first).unionByName(second)
    return rows.select(*sequence_columns(list(PAYMENT_COLUMNS), fields))


def payment_features(spine: DataFrame, events: DataFrame, families: list[Family],
                     hot_events: int = HOT_EVENTS, cutoffs: tuple = ()) -> DataFrame:
    """One row per spine user with the outputs of ``families`` over that user's events.

    With ``cutoffs``, one pass serves several dates: the spine has a ``cutoff`` column with one of
    them, ``events`` reach to the latest, the families are given ``F.col("cutoff")``, and each spine row sees
    its user's events up to its own cutoff. The spine's columns are then kept. An event's
    predecessors are the same at every cutoff, so they are found once.

    ``spine`` holds distinct ``msno``; ``events`` comes from ``payment_events`` (repeated
    records included; each record counts once). Without sequence features, records are
    de-duplicated on ``(msno, seq)`` and aggregated with map-side partial aggregation, so no
    user is ever gathered in one task. With them, one cheap per-user count first looks for
    users above ``hot_events`` events; ordinary users are hash-partitioned on ``msno`` once
    (de-duplication, window and aggregate share that exchange), and heavy users, if any, go
    through ``chunked_sequence``.
    """
    aggs: dict[str, Column] = {}
    for fam in families:
        aggs.update(fam.aggs)
    exprs = [e.alias(f"a_{n}") for n, e in aggs.items()]
    keys = [KEY, "cutoff"] if cutoffs else [KEY]

    def summed(rows: DataFrame) -> DataFrame:
        if cutoffs:
            seen_by = F.filter(F.array(*map(cutoff_day, cutoffs)), lambda c: F.col("transaction_date") <= c)
            rows = rows.withColumn("cutoff", F.explode(seen_by))
        return rows.groupBy(*keys).agg(*exprs)

    if not any(f.needs_sequence for f in families):
        per_user = summed(events.dropDuplicates([KEY, "seq"]))
    else:
        heavy, n_heavy = hot_keys(events, KEY, hot_events)
        rows = events.count()
        if n_heavy == 0:
            per_user = summed(with_sequence(distinct_records(events, rows)))
        else:
            heavy = key_filter(heavy, n_heavy)
            light = distinct_records(events.join(heavy, KEY, "left_anti"), rows)
            light_users = summed(with_sequence(light))
            heavy_rows = events.join(heavy, KEY, "left_semi").dropDuplicates([KEY, "seq"])
            heavy_users = summed(chunked_sequence(heavy_rows))
            per_user = light_users.unionByName(heavy_users)
    kept = spine.columns if cutoffs else [KEY]
    joined = spine.select(*kept).join(per_user, keys, "left")
    return joined.select(*kept, *[o for fam in families for o in fam.outputs])


def transaction_feature_families(cutoff) -> list[Family]:
    """The 54 payment-history features, in their stored column order."""
    return [transaction_counts(), plan_days_stats(), field_max_and_mode(),
            first_transaction_age(cutoff), conditional_recency(cutoff), month_boundary_counts(),
            transaction_shares(), first_and_latest(), recent_change_flags()]


def transaction_dynamics_families(cutoff) -> list[Family]:
    """The 32 payment-sequence features, in their stored column order."""
    return [latest_date_flags(cutoff), price_agreement(), change_counts(), date_gap_stats()]


def month_boundary_flags(payments: DataFrame) -> DataFrame:
    """Per payment record: month-boundary flags of its event and expiry dates.

    Expiry flags are NULL when the expiry date is NULL or impossible.
    """
    typed = typed_payments(payments).dropDuplicates(["seq"])
    exp = F.col("membership_expire_date")
    return typed.select(
        "seq", KEY,
        flag(is_month_start("transaction_date")).alias("trans_is_month_start"),
        flag(is_month_end("transaction_date")).alias("trans_is_month_end"),
        F.when(exp.isNotNull(), flag(is_month_start(exp))).alias("exp_is_month_start"),
        F.when(exp.isNotNull(), flag(is_month_end(exp))).alias("exp_is_month_end"))
