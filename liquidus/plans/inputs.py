"""Shared building blocks of the query plans over one data folder.

``Inputs`` reads the raw tables from ``base_dir`` and exposes the cleaned
rows, the stock-month aggregate, the axes and the spines as lazily built
DataFrames, so every query composes the same operators. The stock-month
aggregate is written to the session's checkpoint folder when first used: it has
a row per stock and month, however many daily rows and copies there are.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liquidus.operators import calendar, characteristics, cleaning, cross_section, dedup, factors, industry, returns, shares
from liquidus.operators import as_coded as coded
from liquidus.session import scratch_path
from liquidus.sources import tables
from liquidus.sources.discovery import discover_workbooks


class Inputs:
    """Lazily built frames of one data folder.

    With ``known_by``, a landing time such as ``2020-01-01 00:00:00``, they hold
    what could be known then: trade rows and capital changes that landed later
    are left out before anything is derived from them.
    """

    def __init__(self, spark: SparkSession, base_dir: str, known_by: str | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.known_by = known_by

    def _known(self, landed: DataFrame) -> DataFrame:
        return landed.where(F.col("loaded_at") <= F.lit(self.known_by).cast("timestamp_ntz"))

    # raw tables
    @cached_property
    def trade_cells(self) -> DataFrame:
        cells = tables.trade_cells(self.spark, self.base_dir)
        return self._known(cells) if self.known_by else cells

    @cached_property
    def n_cells(self) -> int:
        """Rows of the trade cells, which Parquet files state without being read."""
        return self.trade_cells.count()

    @cached_property
    def workbook_files(self) -> DataFrame:
        return tables.workbook_files(self.spark, self.base_dir)

    @cached_property
    def capchg_cells(self) -> DataFrame:
        if self.known_by:
            return self._known(tables.capchg_feed(self.spark, self.base_dir))
        return tables.capchg_cells(self.spark, self.base_dir)

    @cached_property
    def stock_industry(self) -> DataFrame:
        return tables.stock_industry(self.spark, self.base_dir)

    @cached_property
    def industry_classes(self) -> DataFrame:
        return tables.industry_classes(self.spark, self.base_dir)

    @cached_property
    def distributions(self) -> DataFrame:
        return tables.distributions(self.spark, self.base_dir)

    # cleaning
    @cached_property
    def discovered(self) -> DataFrame:
        return discover_workbooks(self.workbook_files)

    @cached_property
    def read_cells(self) -> DataFrame:
        return cleaning.cells_of_read_files(self.trade_cells, self.workbook_files)

    @cached_property
    def classified(self) -> DataFrame:
        return cleaning.classify_trade_cells(self.read_cells)

    @cached_property
    def trades(self) -> DataFrame:
        return cleaning.valid_trades(self.classified)

    @cached_property
    def changes(self) -> DataFrame:
        return cleaning.clean_capital_changes(self.capchg_cells)

    @cached_property
    def latest_days(self) -> DataFrame:
        return dedup.latest_trade_per_day(self.trades, self.n_cells)

    @cached_property
    def monthly(self) -> DataFrame:
        """Stock-month figures, written once: the axis bounds and every lag read them, not the cells again."""
        path = scratch_path(self.spark, "stock_months")
        months = factors.monthly_activity(self.trades)
        months.write.parquet(path)
        return self.spark.read.schema(months.schema).parquet(path)

    # axes and spines
    @cached_property
    def observed_axis(self) -> DataFrame:
        return calendar.observed_axis(self.changes)

    @cached_property
    def calendar_axis(self) -> DataFrame:
        return calendar.calendar_axis(self.spark, self.monthly, self.changes)

    @cached_property
    def stocks(self) -> DataFrame:
        return calendar.panel_stocks(self.changes)

    @cached_property
    def calendar_spine(self) -> DataFrame:
        return calendar.panel_spine(self.stocks, self.calendar_axis)

    @cached_property
    def bare_axis(self) -> DataFrame:
        """The calendar axis for queries without monthly figures: two months found in one pass over the dates."""
        return calendar.calendar_axis(self.spark, self.trades, self.changes)

    @cached_property
    def bare_spine(self) -> DataFrame:
        return calendar.panel_spine(self.stocks, self.bare_axis)

    @cached_property
    def observed_spine(self) -> DataFrame:
        return calendar.panel_spine(self.stocks, self.observed_axis)

    # factors
    @cached_property
    def factor_cells(self) -> DataFrame:
        return factors.factor_cells(self.calendar_spine, self.monthly, self.changes)

    @cached_property
    def factor_panel(self) -> DataFrame:
        return factors.factor_panel(self.factor_cells)

    @cached_property
    def shares_in_effect(self) -> DataFrame:
        return shares.shares_in_effect(self.bare_spine, self.changes)

    # as-coded preset
    @cached_property
    def monthly_on_axis(self) -> DataFrame:
        return coded.monthly_on_axis(self.monthly, self.observed_axis)

    @cached_property
    def coded_turn_cells(self) -> DataFrame:
        return coded.turnover_cells(
            self.observed_spine, self.monthly_on_axis, shares.monthly_shares_last_in_file(self.changes)
        )

    # returns
    @cached_property
    def daily_returns(self) -> DataFrame:
        return returns.daily_returns(self.latest_days)

    @cached_property
    def monthly_returns(self) -> DataFrame:
        return returns.monthly_returns(self.latest_days)

    @cached_property
    def market_daily(self) -> DataFrame:
        return returns.market_daily_return(self.daily_returns)

    @cached_property
    def panel_next(self) -> DataFrame:
        return cross_section.with_next_return(self.factor_panel, self.monthly_returns)

    # industry
    @cached_property
    def panel_industry(self) -> DataFrame:
        return industry.industry_as_of(self.factor_panel, self.stock_industry, self.industry_classes)

    @cached_property
    def panel_sections(self) -> DataFrame:
        return industry.with_section(self.factor_panel, self.panel_industry)


class DayInputs(Inputs):
    """Inputs for queries that need daily and monthly figures of the trades.

    Both come from one table with a row per stock and day, written when first
    used, so the cells are read and cleaned once. The last day of each month
    carries the month's sums, and each day the price before it in that month.
    """

    @cached_property
    def stock_days(self) -> DataFrame:
        path = scratch_path(self.spark, "stock_days")
        days = characteristics.with_price_before(factors.with_month_sums(dedup.stock_days(self.trades, self.n_cells))).select(
            "stock", "trade_date", "yearmon", "price", F.col("day_volume").alias("volume"), F.col("day_amount").alias("amount"), "before",
            F.col("month").dropFields("mean_amount", "mean_volume").alias("month"),
        )
        days.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(days.schema).parquet(path)

    @cached_property
    def latest_days(self) -> DataFrame:
        return self.stock_days.drop("before", "month")

    @cached_property
    def monthly(self) -> DataFrame:
        return factors.monthly_figures(self.stock_days.where("month is not null").select("stock", "yearmon", "month.*"))

    @cached_property
    def calendar_axis(self) -> DataFrame:
        return calendar.calendar_axis(self.spark, self.stock_days, self.changes)

    @cached_property
    def bare_axis(self) -> DataFrame:
        return self.calendar_axis
