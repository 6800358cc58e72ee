"""Bars, securities and listings followed through time.

Windows here hold the deliveries of one bar, or one row per trading day of a
security, ticker or listing address, so none grows with the number of symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions import url_path, vendor_symbol
from tickwright.operators.dedup import keep_greatest
from tickwright.sources.html import listing_symbols

BAR_VALUES = ["open_price", "high_price", "low_price", "close_price", "adj_close_price", "volume"]


def price_versions(rows: DataFrame) -> DataFrame:
    """Every version of each bar among cleaned deliveries, with the time it was
    the latest one known.

    Deliveries without an extraction instant are left out.  Of several from one
    instant the last loaded counts.  A delivery that repeats the values before
    it adds no version; a return to earlier values does.
    """
    delivered = rows.where(F.col("source_extracted_at").isNotNull()).select(
        "ticker", "price_date", "source_extracted_at", "warehouse_loaded_date", "source_file_path",
        "close_price", "adj_close_price", "open_price", "high_price", "low_price", "volume")
    latest = keep_greatest(delivered, ["ticker", "price_date", "source_extracted_at"],
                           ["warehouse_loaded_date", "source_file_path"])
    bar = Window.partitionBy("ticker", "price_date").orderBy("source_extracted_at")
    values = F.struct(*BAR_VALUES)
    changed = latest.withColumn("changed", ~values.eqNullSafe(F.lag(values).over(bar))).where("changed")
    return changed.select(
        "ticker", "price_date", F.row_number().over(bar).alias("version"), *BAR_VALUES,
        F.col("source_extracted_at").alias("known_from"), F.lead("source_extracted_at").over(bar).alias("known_to"))


def symbol_periods(assignments: DataFrame) -> DataFrame:
    """(security_id, symbol, first_day, end_day) for each notice: it holds until
    the next notice of its security or its symbol, ``end_day`` excluded and null
    while in force.  A notice without a symbol only ends the one before."""
    order = ["assigned_on", "assignment_id"]
    of_security, of_symbol = (Window.partitionBy(c).orderBy(*order) for c in ("security_id", "symbol"))
    notices = (assignments.withColumn("symbol", vendor_symbol(F.col("symbol")))
               .withColumn("next_of_security", F.lead("assigned_on").over(of_security)).where("symbol is not null"))
    return notices.select("security_id", "symbol", F.col("assigned_on").alias("first_day"), F.least(
        "next_of_security", F.lead("assigned_on").over(of_symbol)).alias("end_day"))


def security_prices(staging: DataFrame, assignments: DataFrame) -> DataFrame:
    """One daily series per security across its symbol changes, with returns
    that span them."""
    periods = symbol_periods(assignments)
    in_force = (F.col("ticker") == F.col("symbol")) & (F.col("price_date") >= F.col("first_day")) & (
        F.col("end_day").isNull() | (F.col("price_date") < F.col("end_day")))
    rows = staging.select("ticker", "price_date", "close_price").join(periods, in_force)
    days = Window.partitionBy("security_id").orderBy("price_date")
    previous = F.lag("close_price").over(days)
    return rows.select(
        "security_id", "price_date", "ticker",
        F.last("ticker").over(days.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("latest_ticker"),
        "close_price", F.when(previous != 0, (F.col("close_price") / previous - 1) * 100).alias("return_pct"))


def listing_members(pages: DataFrame) -> DataFrame:
    """(url_path, symbol, members, fetched_on, next_fetched_on): the distinct
    symbols of each listing, their number, and the UTC days of its fetch and of
    the address's next one (null for the newest)."""
    day = lambda c: F.date_from_unix_date(F.floor(F.unix_micros(c) / 86_400_000_000).cast("int"))
    address = Window.partitionBy("url_path").orderBy("fetched_at")
    listings = (pages.select(url_path(F.col("url")).alias("url_path"), "fetched_at").distinct()
                .withColumn("next_fetched_on", day(F.lead("fetched_at").over(address))))
    symbols = listing_symbols(pages)
    sizes = symbols.groupBy("url_path", "fetched_at").agg(F.count("*").alias("members"))
    return (symbols.join(sizes, ["url_path", "fetched_at"]).join(listings, ["url_path", "fetched_at"])
            .select("url_path", "symbol", "members", day(F.col("fetched_at")).alias("fetched_on"), "next_fetched_on"))


def listing_levels(members: DataFrame, returns: DataFrame) -> DataFrame:
    """Equal-weight index of each listing address, starting from 100.

    A listing counts from the day after its fetch through the day of the next
    one, so a day's members were known before it and later removals stay in.
    """
    in_force = (F.col("ticker") == F.col("symbol")) & (F.col("price_date") > F.col("fetched_on")) & (
        F.col("next_fetched_on").isNull() | (F.col("price_date") <= F.col("next_fetched_on")))
    daily = (returns.where("adj_return_pct is not null").join(members, in_force).groupBy("url_path", "price_date")
             .agg(F.max("members").alias("members"), F.count("*").alias("priced"), F.avg("adj_return_pct").alias("return_pct")))
    so_far = Window.partitionBy("url_path").orderBy("price_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("level", 100 * F.product(1 + F.col("return_pct") / 100).over(so_far))


def expected_moves(fact: DataFrame, since: str, days: int = 120, prior_days: float = 10.0) -> DataFrame:
    """Forecast of each bar's absolute daily percentage change since a day.

    It is the mean of the ticker's last ``days`` earlier moves, drawn towards
    the mean move of all tickers on earlier days as if that were ``prior_days``
    more observations.  Without any earlier row the forecast is 0.  Undefined
    and infinite moves are not learnt from.
    """
    move = F.abs("daily_pct_change")
    rows = fact.select("ticker", "price_date", move.alias("actual_move"),
                       F.when(move < float("inf"), move).alias("known"))
    earlier = Window.orderBy("price_date").rowsBetween(-days, -1)
    # One row per calendar day, whatever the number of tickers.
    market = rows.groupBy("price_date").agg(F.sum("known").alias("total"), F.count("known").alias("n")).select(
        "price_date", F.coalesce(F.try_divide(F.sum("total").over(earlier), F.sum("n").over(earlier)), F.lit(0.0)).alias("market"))
    own = Window.partitionBy("ticker").orderBy("price_date").rowsBetween(-days, -1)
    history = rows.select("ticker", "price_date", "actual_move", F.coalesce(F.sum("known").over(own), F.lit(0.0)).alias("total"),
                          F.count("known").over(own).alias("n")).where(F.col("price_date") >= F.lit(since).cast("date"))
    return history.join(F.broadcast(market), "price_date").select(
        "ticker", "price_date", "actual_move",
        ((F.col("total") + prior_days * F.col("market")) / (F.col("n") + prior_days)).alias("expected_move"))
