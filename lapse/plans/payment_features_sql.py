"""Check SQL (DuckDB dialect) for the payment-history feature jobs.

Each statement reads the raw tables registered as views under their own names and restates
a job's result by brute force: consecutive events are found by a self-join on row numbers,
first and last events by row number, the mode by counting. Tests compare the Spark jobs with
these statements.
"""

TRAIN_CUTOFF = "2017-01-31"


def _events(cutoff: str) -> str:
    return f"""
ev AS (
  SELECT DISTINCT msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid,
         is_auto_renew,
         TRY_STRPTIME(CAST(transaction_date AS VARCHAR), '%Y%m%d')::DATE AS transaction_date,
         TRY_STRPTIME(CAST(membership_expire_date AS VARCHAR), '%Y%m%d')::DATE AS membership_expire_date,
         is_cancel, seq
  FROM payments
),
evt AS (SELECT * FROM ev WHERE transaction_date <= DATE '{cutoff}'),
ranked AS (
  SELECT *,
         ROW_NUMBER() OVER (PARTITION BY msno ORDER BY transaction_date, seq) AS rn,
         ROW_NUMBER() OVER (PARTITION BY msno ORDER BY transaction_date DESC, seq DESC) AS rd,
         (msno IS NOT NULL AND payment_method_id IS NOT NULL AND payment_plan_days IS NOT NULL
          AND plan_list_price IS NOT NULL AND actual_amount_paid IS NOT NULL
          AND is_auto_renew IS NOT NULL AND transaction_date IS NOT NULL
          AND membership_expire_date IS NOT NULL AND is_cancel IS NOT NULL
          AND seq IS NOT NULL) AS complete
  FROM evt
)"""


def _diff(a: str, b: str) -> str:
    return f"(NOT ({a} IS NOT NULL AND {b} IS NOT NULL AND {a} = {b}))"


def _same(a: str, b: str) -> str:
    return f"({a} IS NOT NULL AND {b} IS NOT NULL AND {a} = {b})"


FIELDS = ("payment_method_id", "payment_plan_days", "plan_list_price", "actual_amount_paid")


def _feature_ctes(spine_table: str, cutoff: str) -> str:
    T = f"DATE '{cutoff}'"
    mode_ctes = []
    for f in FIELDS:
        mode_ctes.append(f"""
mode_{f} AS (
  SELECT msno, v AS mode_{f} FROM (
    SELECT msno, v, ROW_NUMBER() OVER (PARTITION BY msno ORDER BY c DESC, v ASC) AS k
    FROM (SELECT msno, {f} AS v, COUNT(*) AS c FROM evt WHERE {f} IS NOT NULL GROUP BY msno, {f})
  ) WHERE k = 1
)""")
    change_cols = []
    for f in FIELDS:
        change_cols.append(
            f"COUNT(*) FILTER (WHERE {_diff('c.' + f, 'p.' + f)}) AS {f}_noeq_n, "
            f"COUNT(*) FILTER (WHERE {_same('c.' + f, 'p.' + f)}) AS {f}_eq_n")
    recent_cols = []
    for f in FIELDS:
        recent_cols.append(
            f"CASE WHEN r2.seq IS NOT NULL AND {_diff('r1.' + f, 'r2.' + f)} THEN 1 ELSE 0 END AS last_{f}_12_change, "
            f"CASE WHEN r3.seq IS NOT NULL AND {_diff('r1.' + f, 'r3.' + f)} THEN 1 ELSE 0 END AS last_{f}_13_change, "
            f"CASE WHEN r3.seq IS NOT NULL AND {_diff('r2.' + f, 'r3.' + f)} THEN 1 ELSE 0 END AS last_{f}_23_change")
    first_last = ", ".join(
        [f"COALESCE(f1.{f}, 0) AS start_{f}" for f in FIELDS]
        + [f"COALESCE(l1.{f}, 0) AS latest_{f}" for f in FIELDS])
    change_out = []
    for f in FIELDS:
        noeq = f"NULLIF(pc.{f}_noeq_n, 0)"
        eq = f"NULLIF(pc.{f}_eq_n, 0)"
        change_out.append(
            f"CAST({noeq} AS BIGINT) AS {f}_noeq_count, CAST({eq} AS BIGINT) AS {f}_eq_count, "
            f"CAST({noeq} AS DOUBLE) / ({noeq} + {eq}) AS {f}_noeq_freq, "
            f"CAST({eq} AS DOUBLE) / ({noeq} + {eq}) AS {f}_eq_freq")
    exist = ", ".join(
        f"GREATEST(last_{f}_12_change, last_{f}_13_change, last_{f}_23_change) AS last_{f}_123_exist_change"
        for f in FIELDS)
    return f"""WITH spine AS (SELECT DISTINCT msno FROM {spine_table}),{_events(cutoff)},
base AS (
  SELECT msno,
         COUNT(is_cancel) AS trans_all_time,
         COUNT(*) FILTER (WHERE is_cancel = 1) AS trans_cancel_time,
         COUNT(*) FILTER (WHERE is_cancel = 0) AS trans_no_cancel_time,
         COUNT(*) FILTER (WHERE is_auto_renew = 1) AS is_auto_renew_count,
         COUNT(*) FILTER (WHERE is_auto_renew = 0) AS not_auto_renew_count,
         MAX(payment_plan_days) AS trans_plan_days_max,
         MIN(payment_plan_days) AS trans_plan_days_min,
         MEDIAN(payment_plan_days) AS trans_plan_days_median,
         MAX(payment_method_id) AS max_count_payment_method_id,
         MAX(payment_plan_days) AS max_count_payment_plan_days,
         MAX(plan_list_price) AS max_count_plan_list_price,
         MAX(actual_amount_paid) AS max_count_actual_amount_paid,
         {T} - MIN(transaction_date) AS tran_start_to_end,
         {T} - MAX(transaction_date) FILTER (WHERE is_cancel = 1) AS last_cancel_to_end,
         {T} - MAX(transaction_date) FILTER (WHERE is_cancel = 0) AS last_no_cancel_to_end,
         {T} - MAX(transaction_date) FILTER (WHERE is_auto_renew = 1) AS last_auto_to_end,
         {T} - MAX(transaction_date) FILTER (WHERE is_auto_renew = 0) AS last_no_auto_to_end,
         COUNT(*) FILTER (WHERE DAY(transaction_date) = 1) AS trans_is_month_start,
         COUNT(*) FILTER (WHERE transaction_date = LAST_DAY(transaction_date)) AS trans_is_month_end,
         COUNT(*) FILTER (WHERE DAY(membership_expire_date) = 1) AS exp_is_month_start,
         COUNT(*) FILTER (WHERE membership_expire_date = LAST_DAY(membership_expire_date)) AS exp_is_month_end,
         MAX(transaction_date) AS d_max,
         COALESCE(MAX(membership_expire_date), {T}) AS e_max,
         COUNT(*) FILTER (WHERE plan_list_price = actual_amount_paid) AS eq_n,
         COUNT(*) FILTER (WHERE NOT (actual_amount_paid IS NOT NULL AND plan_list_price = actual_amount_paid)) AS noeq_n
  FROM evt GROUP BY msno
),{",".join(mode_ctes)},
pairs AS (
  SELECT c.msno, {", ".join(change_cols)}
  FROM ranked c JOIN ranked p ON c.msno = p.msno AND c.rn = p.rn + 1
  GROUP BY c.msno
),
gaps AS (
  SELECT c.msno,
         CAST(c.transaction_date - p.transaction_date AS INTEGER) AS gt,
         CAST(c.membership_expire_date - p.membership_expire_date AS INTEGER) AS ge
  FROM ranked c JOIN ranked p ON c.msno = p.msno AND c.rn = p.rn + 1
  WHERE c.complete AND p.complete
),
gap_stats AS (
  SELECT msno, MAX(gt) AS transaction_date_max, MIN(gt) AS transaction_date_min,
         AVG(gt) AS transaction_date_mean, MEDIAN(gt) AS transaction_date_median,
         MAX(ge) AS membership_expire_date_max, MIN(ge) AS membership_expire_date_min,
         AVG(ge) AS membership_expire_date_mean, MEDIAN(ge) AS membership_expire_date_median
  FROM gaps GROUP BY msno
),
recent AS (
  SELECT s.msno, {", ".join(recent_cols)}
  FROM spine s
  LEFT JOIN ranked r1 ON r1.msno = s.msno AND r1.rd = 1
  LEFT JOIN ranked r2 ON r2.msno = s.msno AND r2.rd = 2
  LEFT JOIN ranked r3 ON r3.msno = s.msno AND r3.rd = 3
),
feats AS (
  SELECT s.msno,
         CAST(COALESCE(b.trans_all_time, 0) AS BIGINT) AS trans_all_time,
         CAST(COALESCE(b.trans_cancel_time, 0) AS BIGINT) AS trans_cancel_time,
         CAST(COALESCE(b.trans_no_cancel_time, 0) AS BIGINT) AS trans_no_cancel_time,
         CAST(COALESCE(b.is_auto_renew_count, 0) AS BIGINT) AS is_auto_renew_count,
         CAST(COALESCE(b.not_auto_renew_count, 0) AS BIGINT) AS not_auto_renew_count,
         CAST(COALESCE(b.trans_plan_days_max, 0) AS INTEGER) AS trans_plan_days_max,
         CAST(COALESCE(b.trans_plan_days_min, 0) AS INTEGER) AS trans_plan_days_min,
         CAST(COALESCE(b.trans_plan_days_median, 0) AS DOUBLE) AS trans_plan_days_median,
         CAST(COALESCE(b.max_count_payment_method_id, 0) AS INTEGER) AS max_count_payment_method_id,
         CAST(COALESCE(b.max_count_payment_plan_days, 0) AS INTEGER) AS max_count_payment_plan_days,
         CAST(COALESCE(b.max_count_plan_list_price, 0) AS INTEGER) AS max_count_plan_list_price,
         CAST(COALESCE(b.max_count_actual_amount_paid, 0) AS INTEGER) AS max_count_actual_amount_paid,
         CAST(COALESCE(m1.mode_payment_method_id, 0) AS INTEGER) AS mode_payment_method_id,
         CAST(COALESCE(m2.mode_payment_plan_days, 0) AS INTEGER) AS mode_payment_plan_days,
         CAST(COALESCE(m3.mode_plan_list_price, 0) AS INTEGER) AS mode_plan_list_price,
         CAST(COALESCE(m4.mode_actual_amount_paid, 0) AS INTEGER) AS mode_actual_amount_paid,
         CAST(COALESCE(b.tran_start_to_end, 0) AS INTEGER) AS tran_start_to_end,
         CAST(COALESCE(b.last_cancel_to_end, 0) AS INTEGER) AS last_cancel_to_end,
         CAST(COALESCE(b.last_no_cancel_to_end, 0) AS INTEGER) AS last_no_cancel_to_end,
         CAST(COALESCE(b.last_auto_to_end, 0) AS INTEGER) AS last_auto_to_end,
         CAST(COALESCE(b.last_no_auto_to_end, 0) AS INTEGER) AS last_no_auto_to_end,
         CAST(COALESCE(b.trans_is_month_start, 0) AS BIGINT) AS trans_is_month_start,
         CAST(COALESCE(b.trans_is_month_end, 0) AS BIGINT) AS trans_is_month_end,
         CAST(COALESCE(b.exp_is_month_start, 0) AS BIGINT) AS exp_is_month_start,
         CAST(COALESCE(b.exp_is_month_end, 0) AS BIGINT) AS exp_is_month_end,
         CAST(b.is_auto_renew_count AS DOUBLE) / NULLIF(b.trans_all_time, 0) AS is_autonew_freq,
         CAST(b.not_auto_renew_count AS DOUBLE) / NULLIF(b.trans_all_time, 0) AS not_autonew_freq,
         CAST(b.trans_cancel_time AS DOUBLE) / NULLIF(b.trans_all_time, 0) AS cancel_freq,
         CAST(b.trans_no_cancel_time AS DOUBLE) / NULLIF(b.trans_all_time, 0) AS no_cancel_freq,
         CAST(b.trans_is_month_start AS DOUBLE) / NULLIF(b.trans_all_time, 0) AS trans_is_month_start_freq,
         CAST(b.trans_is_month_end AS DOUBLE) / NULLIF(b.trans_all_time, 0) AS trans_is_month_end_freq,
         CAST(b.exp_is_month_start AS DOUBLE) / NULLIF(b.trans_all_time, 0) AS exp_is_month_start_freq,
         CAST(b.exp_is_month_end AS DOUBLE) / NULLIF(b.trans_all_time, 0) AS exp_is_month_end_freq,
         CASE WHEN COALESCE(b.trans_all_time, 0) <> COALESCE(b.trans_no_cancel_time, 0) THEN 1 ELSE 0 END AS exist_cancel,
         {first_last},
         r.*,
         CASE WHEN b.d_max IS NULL THEN NULL WHEN DAY(b.d_max) = 1 THEN 1 ELSE 0 END AS trans_date_max_is_month_start,
         CASE WHEN b.d_max IS NULL THEN NULL WHEN b.d_max = LAST_DAY(b.d_max) THEN 1 ELSE 0 END AS trans_date_max_is_month_end,
         CASE WHEN b.d_max IS NULL THEN NULL WHEN DAY(b.e_max) = 1 THEN 1 ELSE 0 END AS exp_date_max_is_month_start,
         CASE WHEN b.d_max IS NULL THEN NULL WHEN b.e_max = LAST_DAY(b.e_max) THEN 1 ELSE 0 END AS exp_date_max_is_month_end,
         CAST(NULLIF(b.eq_n, 0) AS BIGINT) AS plan_actual_equal_count,
         CAST(NULLIF(b.noeq_n, 0) AS BIGINT) AS plan_actual_noequal_count,
         CAST(NULLIF(b.eq_n, 0) AS DOUBLE) / (NULLIF(b.eq_n, 0) + NULLIF(b.noeq_n, 0)) AS plan_actual_equal_count_freq,
         CAST(NULLIF(b.noeq_n, 0) AS DOUBLE) / (NULLIF(b.eq_n, 0) + NULLIF(b.noeq_n, 0)) AS plan_actual_noequal_count_freq,
         {", ".join(change_out)},
         g.transaction_date_max, g.transaction_date_min, g.transaction_date_mean,
         CAST(g.transaction_date_median AS DOUBLE) AS transaction_date_median,
         g.membership_expire_date_max, g.membership_expire_date_min, g.membership_expire_date_mean,
         CAST(g.membership_expire_date_median AS DOUBLE) AS membership_expire_date_median
  FROM spine s
  LEFT JOIN base b ON b.msno = s.msno
  LEFT JOIN mode_payment_method_id m1 ON m1.msno = s.msno
  LEFT JOIN mode_payment_plan_days m2 ON m2.msno = s.msno
  LEFT JOIN mode_plan_list_price m3 ON m3.msno = s.msno
  LEFT JOIN mode_actual_amount_paid m4 ON m4.msno = s.msno
  LEFT JOIN ranked f1 ON f1.msno = s.msno AND f1.rn = 1
  LEFT JOIN ranked l1 ON l1.msno = s.msno AND l1.rd = 1
  LEFT JOIN (SELECT * EXCLUDE (msno), msno AS r_msno FROM recent) r ON r.r_msno = s.msno
  LEFT JOIN pairs pc ON pc.msno = s.msno
  LEFT JOIN gap_stats g ON g.msno = s.msno
),
feats2 AS (SELECT *, {exist} FROM feats)
"""


COUNTS = ["trans_all_time", "trans_cancel_time", "trans_no_cancel_time", "is_auto_renew_count",
          "not_auto_renew_count"]
PLAN_DAYS = ["trans_plan_days_max", "trans_plan_days_min", "trans_plan_days_median"]
MAXES = [f"max_count_{f}" for f in FIELDS]
MODES = [f"mode_{f}" for f in FIELDS]
START = ["tran_start_to_end"]
RECENCY = ["last_cancel_to_end", "last_no_cancel_to_end", "last_auto_to_end", "last_no_auto_to_end"]
BOUNDARY = ["trans_is_month_start", "trans_is_month_end", "exp_is_month_start", "exp_is_month_end"]
SHARES = ["is_autonew_freq", "not_autonew_freq", "cancel_freq", "no_cancel_freq"] + \
    [f"{c}_freq" for c in BOUNDARY] + ["exist_cancel"]
FIRST_LATEST = [f"start_{f}" for f in FIELDS] + [f"latest_{f}" for f in FIELDS]
RECENT = [f"last_{f}_{k}" for f in FIELDS
          for k in ("12_change", "13_change", "23_change", "123_exist_change")]
LATEST_FLAGS = ["trans_date_max_is_month_start", "trans_date_max_is_month_end",
                "exp_date_max_is_month_start", "exp_date_max_is_month_end"]
PRICE = ["plan_actual_equal_count", "plan_actual_noequal_count", "plan_actual_equal_count_freq",
         "plan_actual_noequal_count_freq"]
CHANGES = [f"{f}_{k}" for f in FIELDS for k in ("noeq_count", "eq_count", "noeq_freq", "eq_freq")]
GAPS = [f"{c}_{s}" for c in ("transaction_date", "membership_expire_date")
        for s in ("max", "min", "mean", "median")]

TRANSACTION_FEATURE_COLUMNS = (COUNTS + PLAN_DAYS + MAXES + START + RECENCY + BOUNDARY + SHARES
                               + FIRST_LATEST + RECENT)
TRANSACTION_DYNAMICS_COLUMNS = LATEST_FLAGS + PRICE + CHANGES + GAPS


def _select(columns: list[str], spine_table: str = "churn_train", cutoff: str = TRAIN_CUTOFF,
            extra: str = "") -> str:
    cols = ", ".join(["msno"] + columns)
    return _feature_ctes(spine_table, cutoff) + f"SELECT {cols}{extra} FROM feats2"


TRANSACTION_COUNTS_SQL = _select(COUNTS)
PLAN_DAYS_STATS_SQL = _select(PLAN_DAYS)
FIELD_MAX_AND_MODE_SQL = _select(MAXES + MODES)
FIRST_TRANSACTION_AGE_SQL = _select(START)
CONDITIONAL_RECENCY_SQL = _select(RECENCY)
MONTH_BOUNDARY_COUNTS_SQL = _select(BOUNDARY)
TRANSACTION_SHARES_SQL = _select(SHARES)
FIRST_AND_LATEST_SQL = _select(FIRST_LATEST)
RECENT_CHANGE_FLAGS_SQL = _select(RECENT)
LATEST_DATE_FLAGS_SQL = _select(LATEST_FLAGS)
PRICE_AGREEMENT_SQL = _select(PRICE)
CHANGE_COUNTS_SQL = _select(CHANGES)
DATE_GAP_STATS_SQL = _select(GAPS)
TRANSACTION_FEATURES_SQL = _select(TRANSACTION_FEATURE_COLUMNS)
TRANSACTION_DYNAMICS_SQL = _select(TRANSACTION_DYNAMICS_COLUMNS)
FEATURE_SNAPSHOT_SQL = _select(TRANSACTION_FEATURE_COLUMNS, extra=f", DATE '{TRAIN_CUTOFF}' AS cutoff")

AS_OF_PAYMENTS_SQL = f"""
SELECT msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid, is_auto_renew,
       TRY_STRPTIME(CAST(transaction_date AS VARCHAR), '%Y%m%d')::DATE AS transaction_date,
       TRY_STRPTIME(CAST(membership_expire_date AS VARCHAR), '%Y%m%d')::DATE AS membership_expire_date,
       is_cancel, seq
FROM payments
WHERE TRY_STRPTIME(CAST(transaction_date AS VARCHAR), '%Y%m%d')::DATE <= DATE '{TRAIN_CUTOFF}'
"""

PAYMENT_MONTH_BOUNDARY_FLAGS_SQL = """
WITH p AS (
  SELECT DISTINCT seq, msno,
         TRY_STRPTIME(CAST(transaction_date AS VARCHAR), '%Y%m%d')::DATE AS t,
         TRY_STRPTIME(CAST(membership_expire_date AS VARCHAR), '%Y%m%d')::DATE AS e
  FROM payments
)
SELECT seq, msno,
       CASE WHEN DAY(t) = 1 THEN 1 ELSE 0 END AS trans_is_month_start,
       CASE WHEN t = LAST_DAY(t) THEN 1 ELSE 0 END AS trans_is_month_end,
       CASE WHEN e IS NULL THEN NULL WHEN DAY(e) = 1 THEN 1 ELSE 0 END AS exp_is_month_start,
       CASE WHEN e IS NULL THEN NULL WHEN e = LAST_DAY(e) THEN 1 ELSE 0 END AS exp_is_month_end
FROM p
"""
