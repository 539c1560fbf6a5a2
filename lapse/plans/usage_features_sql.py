"""Check SQL (DuckDB dialect) for the usage-window jobs."""

METRICS = ("num_25", "num_50", "num_75", "num_985", "num_100", "num_unq", "total_secs")
STATS = (("mean", "AVG"), ("max", "MAX"), ("min", "MIN"), ("median", "MEDIAN"))


def usage_sql(windows, cutoff: str = "2017-01-31", spine_table: str = "churn_train") -> str:
    cols = []
    for name, a, b in windows:
        lo, hi = f"DATE '{cutoff}' - INTERVAL {a} DAY", f"DATE '{cutoff}' - INTERVAL {b} DAY"
        for stat, fn in STATS:
            for m in METRICS:
                cols.append(f"CAST({fn}({m}) FILTER (WHERE d BETWEEN {lo} AND {hi}) AS DOUBLE) "
                            f"AS {name}_{stat}_{m}")
    names = [c.split(" AS ")[-1] for c in cols]
    return f"""
WITH spine AS (SELECT DISTINCT msno FROM {spine_table}),
logs AS (
  SELECT msno, TRY_STRPTIME(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS d,
         {", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in METRICS)}
  FROM user_logs
),
complete AS (
  SELECT * FROM logs
  WHERE msno IS NOT NULL AND d IS NOT NULL AND {" AND ".join(f"{m} IS NOT NULL" for m in METRICS)}
),
per_user AS (SELECT msno, {", ".join(cols)} FROM complete GROUP BY msno)
SELECT s.msno, {", ".join(f"p.{n}" for n in names)}
FROM spine s LEFT JOIN per_user p ON p.msno = s.msno
"""


USAGE_MONTH_FEATURES_SQL = usage_sql((("last_1_month", 30, 0), ("last_2_month", 60, 30)))
USAGE_WEEK_FEATURES_SQL = usage_sql((("last_1_week", 7, 0), ("last_2_week", 14, 7)))
USAGE_YEAR_FEATURES_SQL = usage_sql((("last_1_year", 640, 305), ("last_2_year", 1005, 670)))
USAGE_WINDOW_FEATURES_SQL = usage_sql((("q1", 90, 0), ("q2", 180, 90)))
