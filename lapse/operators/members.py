"""Member-profile features: flags, date parts, gender code and tenure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.functions.columns import flag12
from lapse.functions.dates import as_date, parse_int_date

KEY = "msno"

RAW_COLUMNS = ("city", "bd", "gender", "registered_via", "registration_init_time", "expiration_date")

FLAG_NAMES = ("city_is_one", "age_is_zero", "age_is_neg", "age_larger_100", "age_between_10_80",
              "gender_is_nan", "register_via_is_7", "register_via_is_9", "register_via_is_13")

DATE_PART_NAMES = ("register_init_year", "expiration_year", "expiration_date_dayofyear",
                   "expiration_date_month", "expiration_date_year")


def typed_members(members: DataFrame) -> DataFrame:
    """Profiles with both ``yyyyMMdd`` dates typed as DATE; gender kept exactly as stored."""
    return members.select(
        KEY, "city", "bd", "gender", "registered_via",
        parse_int_date("registration_init_time").alias("registration_init_time"),
        parse_int_date("expiration_date").alias("expiration_date"))


def gender_code(col: Column | str = "gender") -> Column:
    """1 for exactly ``male``, 0 for exactly ``female``, NULL for anything else."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == "male", 1).when(c == "female", 0).cast("int")


def flag_columns() -> list[Column]:
    """The nine profile flags, 2 when the condition holds and 1 otherwise (NULL included)."""
    bd, via = F.col("bd"), F.col("registered_via")
    return [
        flag12(F.col("city") == 1).alias("city_is_one"),
        flag12(bd == 0).alias("age_is_zero"),
        flag12(bd < 0).alias("age_is_neg"),
        flag12(bd > 100).alias("age_larger_100"),
        flag12((bd > 10) & (bd < 80)).alias("age_between_10_80"),
        flag12(F.col("gender").isNull()).alias("gender_is_nan"),
        flag12(via == 7).alias("register_via_is_7"),
        flag12(via == 9).alias("register_via_is_9"),
        flag12(via == 13).alias("register_via_is_13"),
    ]


def date_part_columns() -> list[Column]:
    """Registration year and the expiry's year (twice, as the model sees it), day of year and
    month. Dates that are not real days give NULL parts."""
    reg = parse_int_date("registration_init_time")
    exp = parse_int_date("expiration_date")
    return [F.year(reg).alias("register_init_year"),
            F.year(exp).alias("expiration_year"),
            F.dayofyear(exp).alias("expiration_date_dayofyear"),
            F.month(exp).alias("expiration_date_month"),
            F.year(exp).alias("expiration_date_year")]


def member_flags(members: DataFrame) -> DataFrame:
    return members.select(KEY, *flag_columns())


def member_date_parts(members: DataFrame) -> DataFrame:
    return members.select(KEY, *date_part_columns())


def encode_gender(members: DataFrame) -> DataFrame:
    return members.select(KEY, gender_code().alias("gender"))


def member_tenure(members: DataFrame, as_of) -> DataFrame:
    """Days from registration to ``as_of``; negative when registered later."""
    reg = parse_int_date("registration_init_time")
    return members.select(KEY, F.datediff(F.lit(as_date(as_of)), reg).alias("tenure_days"))


def profile_columns() -> list[Column]:
    """The 20 profile features: six raw columns (gender coded, dates as stored integers),
    the nine flags and the five date parts."""
    raw = [F.col("city"), F.col("bd"), gender_code().alias("gender"), F.col("registered_via"),
           F.col("registration_init_time"), F.col("expiration_date")]
    return raw + flag_columns() + date_part_columns()


def member_features(spine: DataFrame, members: DataFrame) -> DataFrame:
    """One row per spine user with the 20 profile features; NULL without a profile."""
    profile = members.select(KEY, *profile_columns())
    return spine.select(KEY).join(profile, KEY, "left")
