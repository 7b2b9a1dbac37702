"""Star-schema load: six dimensions and four insert-only facts.

Surrogate keys are 64-bit hashes of the business key, so batch and stream
loads agree on a key without a shared sequence; ``check_constraints`` catches
any collision as a uniqueness violation.  Stored facts keep the business ids
beside the surrogates, which lets the marts group by device, region and user
without joining the dimensions back.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.functions.numeric import date_key, surrogate_key

DIMENSIONS = ["dim_date", "dim_user", "dim_content", "dim_device", "dim_geography", "dim_campaign"]
FACTS = ["fact_view", "fact_ad", "fact_subscription", "fact_support"]

# Business key of every warehouse table.
TABLE_KEYS = {
    "dim_date": "date_key", "dim_user": "user_id", "dim_content": "content_id",
    "dim_device": "device_name", "dim_geography": "region", "dim_campaign": "campaign_id",
    "fact_view": "event_id", "fact_ad": "ad_event_id", "fact_subscription": "subscription_id",
    "fact_support": "ticket_id",
}

# Columns each table exposes to report users (business values, not surrogates).
PUBLIC_COLUMNS = {
    "dim_date": ["date_key", "full_date", "year", "quarter", "month", "month_name", "day", "day_of_week",
                 "day_name", "is_weekend"],
    "dim_user": ["user_key", "user_id", "subscription_type", "region", "device"],
    "dim_content": ["content_key", "content_id", "genre", "language", "release_date", "duration_min"],
    "dim_device": ["device_key", "device_name"],
    "dim_geography": ["geography_key", "region"],
    "dim_campaign": ["campaign_key", "campaign_id"],
    "fact_view": ["event_id", "user_id", "content_id", "device_name", "region", "date_key", "event_timestamp",
                  "event_type", "watch_seconds"],
    "fact_ad": ["ad_event_id", "user_id", "content_id", "campaign_id", "region", "date_key", "event_timestamp",
                "impression", "click"],
    "fact_subscription": ["subscription_id", "user_id", "start_date_key", "plan", "status"],
    "fact_support": ["ticket_id", "user_id", "date_key", "created_at", "issue_type"],
}

# Surrogate keys of the event facts and the business ids that they are hashes of.
FACT_KEYS = {
    "fact_view": {"user_key": "user_id", "content_key": "content_id", "device_key": "device_name", "geography_key": "region"},
    "fact_ad": {"user_key": "user_id", "content_key": "content_id", "campaign_key": "campaign_id", "geography_key": "region"},
}

# What the date of a fact comes from.
FACT_TIMES = {"fact_view": "event_timestamp", "fact_ad": "event_timestamp", "fact_subscription": "start_date",
              "fact_support": "created_at"}

# Stored event facts are laid out by day for partition pruning.
PARTITIONING = {"fact_view": ["date_key"], "fact_ad": ["date_key"]}


def calendar(dates: DataFrame, col: str = "full_date") -> DataFrame:
    """Calendar attributes of distinct dates: key, parts, English names, Monday-0 weekday."""
    d = F.col(col)
    dow = F.weekday(d)
    return dates.select(
        date_key(d).alias("date_key"), d.alias("full_date"),
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"), F.dayofmonth(d).alias("day"),
        dow.alias("day_of_week"), F.date_format(d, "EEEE").alias("day_name"),
        (dow >= 5).alias("is_weekend"),
    )


def dim_date(views: DataFrame, ads: DataFrame, subscriptions: DataFrame, support: DataFrame) -> DataFrame:
    """The distinct observed UTC dates of events, subscription starts and tickets."""
    dates = (views.select(F.to_date("timestamp").alias("full_date"))
             .unionByName(ads.select(F.to_date("timestamp").alias("full_date")))
             .unionByName(subscriptions.select(F.col("start_date").alias("full_date")))
             .unionByName(support.select(F.to_date("created_at").alias("full_date")))
             .where(F.col("full_date").isNotNull()).distinct())
    return calendar(dates).withColumn("loaded_by", F.lit("batch"))


def dates_of_facts(facts: dict[str, DataFrame]) -> DataFrame:
    """The date dimension of loaded ``facts``: no feed has to be cleaned again for it."""
    dates = None
    for name, table in facts.items():
        part = table.select(F.to_date(FACT_TIMES[name]).alias("full_date"))
        dates = part if dates is None else dates.unionByName(part)
    return calendar(dates.where(F.col("full_date").isNotNull()).distinct()).withColumn("loaded_by", F.lit("batch"))


def _stamp(df: DataFrame, loaded_at: _dt.datetime | None, source: str | None = None) -> DataFrame:
    at = F.lit(loaded_at).cast("timestamp") if loaded_at else F.current_timestamp()
    df = df.withColumn("loaded_at", at)
    if source is not None:
        df = df.withColumn("source_file", F.lit(source))
    return df


def dim_user(users: DataFrame) -> DataFrame:
    return users.select(surrogate_key("user_id").alias("user_key"), "user_id", "subscription_type", "region",
                        "device", "source_file")


def dim_content(content: DataFrame) -> DataFrame:
    return content.select(surrogate_key("content_id").alias("content_key"), "content_id", "genre", "language",
                          "release_date", F.col("duration").alias("duration_min"), "source_file")


def dim_values(df: DataFrame, col: str, name: str, key: str) -> DataFrame:
    """Distinct non-null values of ``col`` as a small dimension with a hashed key."""
    values = df.select(F.col(col).alias(name)).where(F.col(name).isNotNull()).distinct()
    return values.select(surrogate_key(name).alias(key), name)


def dim_device(users: DataFrame) -> DataFrame:
    return dim_values(users, "device", "device_name", "device_key")


def dim_geography(users: DataFrame) -> DataFrame:
    return dim_values(users, "region", "region", "geography_key")


def dim_campaign(ads: DataFrame) -> DataFrame:
    return dim_values(ads, "campaign_id", "campaign_id", "campaign_key")


def _profiles(users: DataFrame) -> DataFrame:
    return users.select("user_id", F.col("device").alias("device_name"), "region")


def fact_view(views: DataFrame, users: DataFrame) -> DataFrame:
    """One row per cleaned view; device and region come from the user's profile."""
    joined = views.join(_profiles(users), on="user_id", how="inner")
    return joined.select(
        "event_id", "user_id", "content_id", "device_name", "region",
        surrogate_key("user_id").alias("user_key"), surrogate_key("content_id").alias("content_key"),
        surrogate_key("device_name").alias("device_key"), surrogate_key("region").alias("geography_key"),
        date_key("timestamp").alias("date_key"), F.col("timestamp").alias("event_timestamp"),
        "event_type", "watch_seconds", "source_file",
        F.lit(None).cast("string").alias("stream_batch_id"), F.lit(None).cast("long").alias("msg_offset"),
    )


def fact_ad(ads: DataFrame, users: DataFrame) -> DataFrame:
    """One row per cleaned ad opportunity; region comes from the user's profile."""
    joined = ads.join(users.select("user_id", "region"), on="user_id", how="inner")
    return joined.select(
        "ad_event_id", "user_id", "content_id", "campaign_id", "region",
        surrogate_key("user_id").alias("user_key"), surrogate_key("content_id").alias("content_key"),
        surrogate_key("campaign_id").alias("campaign_key"), surrogate_key("region").alias("geography_key"),
        date_key("timestamp").alias("date_key"), F.col("timestamp").alias("event_timestamp"),
        "impression", "click", "source_file",
        F.lit(None).cast("string").alias("stream_batch_id"), F.lit(None).cast("long").alias("msg_offset"),
    )


def fact_subscription(subscriptions: DataFrame) -> DataFrame:
    """One row per cleaned subscription; an unknown start date keeps a null key."""
    return subscriptions.select(
        "subscription_id", "user_id", surrogate_key("user_id").alias("user_key"),
        date_key("start_date").alias("start_date_key"), "start_date", "plan", "status", "source_file",
    )


def fact_support(support: DataFrame) -> DataFrame:
    return support.select(
        "ticket_id", "user_id", surrogate_key("user_id").alias("user_key"),
        date_key("created_at").alias("date_key"), "created_at", "issue_type", "source_file",
    )


@dataclass
class Warehouse:
    """The ten warehouse tables, either built from cleaned feeds or read from a store."""

    dim_date: DataFrame
    dim_user: DataFrame
    dim_content: DataFrame
    dim_device: DataFrame
    dim_geography: DataFrame
    dim_campaign: DataFrame
    fact_view: DataFrame
    fact_ad: DataFrame
    fact_subscription: DataFrame
    fact_support: DataFrame

    @classmethod
    def build(cls, clean: dict[str, DataFrame], loaded_at: _dt.datetime | None = None) -> "Warehouse":
        users, content = clean["users_raw"], clean["content_raw"]
        views, ads = clean["views_raw"], clean["ads_raw"]
        subs, support = clean["subscriptions_raw"], clean["support_raw"]
        return cls(
            dim_date=dim_date(views, ads, subs, support),
            dim_user=_stamp(dim_user(users), loaded_at),
            dim_content=_stamp(dim_content(content), loaded_at),
            dim_device=dim_device(users),
            dim_geography=dim_geography(users),
            dim_campaign=dim_campaign(ads),
            fact_view=_stamp(fact_view(views, users), loaded_at),
            fact_ad=_stamp(fact_ad(ads, users), loaded_at),
            fact_subscription=_stamp(fact_subscription(subs), loaded_at),
            fact_support=_stamp(fact_support(support), loaded_at),
        )

    @classmethod
    def read(cls, store) -> "Warehouse":
        return cls(**{f.name: store.read(f.name) for f in fields(cls)})

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def public(self, name: str) -> DataFrame:
        return getattr(self, name).select(*PUBLIC_COLUMNS[name])

    def views_with_titles(self) -> DataFrame:
        """View facts with their title's genre and duration (the marts' star join)."""
        titles = self.dim_content.select("content_id", "genre", "duration_min")
        return self.fact_view.join(titles, on="content_id", how="inner")


# -- constraints ---------------------------------------------------------------

# Unique, not-null business ids and surrogate keys.
UNIQUE_COLUMNS = [
    ("dim_user", "user_id"), ("dim_content", "content_id"), ("dim_device", "device_name"),
    ("dim_geography", "region"), ("dim_campaign", "campaign_id"), ("dim_date", "date_key"),
    ("dim_date", "full_date"), ("fact_view", "event_id"), ("fact_ad", "ad_event_id"),
    ("fact_subscription", "subscription_id"), ("fact_support", "ticket_id"),
    ("dim_user", "user_key"), ("dim_content", "content_key"), ("dim_device", "device_key"),
    ("dim_geography", "geography_key"), ("dim_campaign", "campaign_key"),
]

# Fact surrogate keys and the dimension key they reference.
FOREIGN_KEYS = [
    ("fact_view", "user_key", "dim_user"), ("fact_view", "content_key", "dim_content"),
    ("fact_view", "device_key", "dim_device"), ("fact_view", "geography_key", "dim_geography"),
    ("fact_view", "date_key", "dim_date"),
    ("fact_ad", "user_key", "dim_user"), ("fact_ad", "content_key", "dim_content"),
    ("fact_ad", "campaign_key", "dim_campaign"), ("fact_ad", "geography_key", "dim_geography"),
    ("fact_ad", "date_key", "dim_date"),
    ("fact_subscription", "user_key", "dim_user"), ("fact_subscription", "start_date_key", "dim_date"),
    ("fact_support", "user_key", "dim_user"), ("fact_support", "date_key", "dim_date"),
]

DIMENSION_KEY = {"dim_user": "user_key", "dim_content": "content_key", "dim_device": "device_key",
                 "dim_geography": "geography_key", "dim_campaign": "campaign_key", "dim_date": "date_key"}

# Declared text widths in characters.
MAX_LENGTHS = [
    ("dim_user", "user_id", 50), ("dim_content", "content_id", 50), ("dim_campaign", "campaign_id", 50),
    ("fact_view", "event_id", 50), ("fact_ad", "ad_event_id", 50),
    ("fact_subscription", "subscription_id", 50), ("fact_support", "ticket_id", 50),
    ("dim_user", "subscription_type", 30), ("dim_user", "region", 30), ("dim_user", "device", 30),
    ("dim_device", "device_name", 30), ("dim_geography", "region", 30), ("dim_content", "language", 30),
    ("fact_subscription", "plan", 30),
    ("dim_content", "genre", 50), ("fact_support", "issue_type", 50),
    ("fact_view", "event_type", 20), ("fact_subscription", "status", 20),
    ("dim_date", "month_name", 10), ("dim_date", "day_name", 10),
]


def check_constraints(wh: Warehouse, only: str | None = None) -> DataFrame:
    """Violations of not-null, unique, foreign-key and length constraints, one row per check; of one table with ``only``.

    Checks on one table share a single aggregate scan. All foreign keys of a fact share another one: its distinct keys,
    which combine map-side before the shuffle, are looked for in all their dimensions by one anti join.
    """
    def mine(rules: list[tuple]) -> list[tuple]:
        return [rule for rule in rules if only in (None, rule[0])]

    used_dims = {dim for _, _, dim in mine(FOREIGN_KEYS)}
    tables = wh.tables() if only is None else {name: getattr(wh, name) for name in {only} | used_dims}
    per_table: dict[str, list[tuple[str, str, object]]] = {}
    for table, col in mine(UNIQUE_COLUMNS):
        c = F.col(col)
        per_table.setdefault(table, []).append(("not_null", col, F.count_if(c.isNull())))
        per_table[table].append(("unique", col, F.count(F.lit(1)) - F.count_distinct(c)))
    for table, col, width in mine(MAX_LENGTHS):
        per_table.setdefault(table, []).append(("max_length", col, F.count_if(F.length(col) > width)))
    parts = []
    for table, checks in per_table.items():
        wide = tables[table].agg(*[expr.cast("long").alias(f"c{i}") for i, (_, _, expr) in enumerate(checks)])
        stack = ", ".join(f"'{kind}', '{col}', c{i}" for i, (kind, col, _) in enumerate(checks))
        parts.append(wide.selectExpr(f"'{table}' AS table_name",
                                     f"stack({len(checks)}, {stack}) AS (constraint_type, column_name, violations)"))
    for table in dict.fromkeys(table for table, _, _ in mine(FOREIGN_KEYS)):
        keys = {col: dim for fact, col, dim in FOREIGN_KEYS if fact == table}
        pairs = ", ".join(f"'{col}', CAST({col} AS BIGINT)" for col in keys)
        used = tables[table].selectExpr(f"stack({len(keys)}, {pairs}) AS (column_name, k)").where("k is not null").groupBy("column_name", "k").agg(F.count(F.lit(1)).alias("n"))
        held = None
        for col, dim in keys.items():
            part = tables[dim].select(F.lit(col).alias("column_name"), F.col(DIMENSION_KEY[dim]).cast("long").alias("k"))
            held = part if held is None else held.unionByName(part)
        missing = used.join(held, on=["column_name", "k"], how="left_anti")
        wide = missing.agg(*[F.coalesce(F.sum(F.when(F.col("column_name") == col, F.col("n"))), F.lit(0)).alias(f"c{i}") for i, col in enumerate(keys)])
        stack = ", ".join(f"'foreign_key', '{col}', c{i}" for i, col in enumerate(keys))
        parts.append(wide.selectExpr(f"'{table}' AS table_name", f"stack({len(keys)}, {stack}) AS (constraint_type, column_name, violations)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "constraint_type", "column_name", F.col("violations").cast("long"))
