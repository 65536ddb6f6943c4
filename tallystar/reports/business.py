"""The business report: headline metrics, five formatted tables and a time series for charting."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.concurrency import run_concurrently
from tallystar.functions.money import MONEY, format_currency, format_thousands
from tallystar.mart.star import Mart
from tallystar.operators.reshape import union_all
from tallystar.reports import buyers, ledger, revenue, units
from tallystar.storage.scratch import materialize
from tallystar.storage.store import Draft, Snapshot, TableStore

# Every report section is stored as a table under this prefix.
PREFIX = "report_"
CELLS = f"{PREFIX}cells"

_LABEL_HEADINGS = {
    "country": "Country",
    "channel": "Business Unit",
    "line_label": "Quarter",
}


@dataclass(frozen=True)
class ReportTable:
    """A small numeric table and its display settings.

    ``labels`` are the row label columns. All other columns except ``rank`` are values to format.
    """

    name: str
    numbers: DataFrame
    labels: tuple[str, ...] = ("country",)
    order: tuple[Column | str, ...] = ("rank",)
    as_text: Callable[[Column | str], Column] = format_thousands

    def formatted(self) -> DataFrame:
        """Return the table with display headings, formatted values and a row ``position``."""
        return self.numbers.select(
            F.row_number().over(Window.orderBy(*self.order)).alias("position"),
            *(F.col(name).alias(_LABEL_HEADINGS[name]) for name in self.labels),
            *(
                self.as_text(name).alias(heading)
                for name, heading in self._headings().items()
            ),
        )

    def cells(self) -> DataFrame:
        """Unpivot to one row per value, with its labels, exact ``amount`` and formatted text."""
        line_label = F.col(self.labels[1]) if len(self.labels) > 1 else F.lit("")
        label_cols = [
            F.lit(self.name).alias("section"),
            F.col(self.labels[0]).alias("row_label"),
            line_label.alias("line_label"),
        ]
        value_cols = [
            F.col(n).cast(MONEY).alias(heading)
            for n, heading in self._headings().items()
        ]
        cells = self.numbers.unpivot(label_cols, value_cols, "column_label", "amount")
        return cells.withColumn("cell", self.as_text("amount"))

    def _headings(self) -> dict[str, str]:
        value_cols = [
            name for name in self.numbers.columns if name not in ("rank", *self.labels)
        ]
        return {name: name.capitalize() for name in value_cols}


def write_business_report(mart: Mart, store: TableStore) -> Snapshot:
    """Compute the report from a mart and publish all sections in one commit.

    The sales fact table is scanned once and aggregated to quarterly totals that the sections reuse.
    """
    quarterly_totals, customer_counts, channels = run_concurrently(
        store.spark,
        [
            partial(ledger.summarized, ledger.from_mart(mart)),
            partial(materialize, mart.buyers()),
            mart.channels,
        ],
    )
    years = ledger.years_with_sales(quarterly_totals)
    line_order = F.array_position(F.lit(units.LINE_LABELS), F.col("line_label"))
    tables = [
        ReportTable(
            "top_countries_recent_years",
            revenue.top_countries_in_years(quarterly_totals, years[-2:]),
            as_text=format_currency,
        ),
        ReportTable(
            "quarterly_revenue_by_country",
            revenue.top_countries_by_quarter(quarterly_totals),
        ),
        ReportTable(
            "customers_by_channel",
            buyers.by_channel(customer_counts, channels=channels),
        ),
        ReportTable(
            "revenue_by_channel_year",
            revenue.channels_by_year(quarterly_totals, years),
            labels=("channel",),
            order=("channel",),
        ),
        ReportTable(
            "units_crosstab",
            units.crosstab(quarterly_totals, years[-3:]),
            labels=("country", "line_label"),
            order=("rank", line_order),
        ),
    ]
    metrics = {
        "best_year": revenue.best_year(quarterly_totals),
        "best_country_year": revenue.best_country_year(quarterly_totals),
        "runner_up_country": revenue.runner_up_country(quarterly_totals),
        "year_range": revenue.year_range(quarterly_totals),
        "customer_summary": buyers.summary(customer_counts),
        "quarterly_revenue_series": revenue.quarterly_series(quarterly_totals),
    }

    draft = store.draft()
    jobs = [partial(_write_table, draft, table) for table in tables]
    jobs += [partial(draft.replace, PREFIX + name, df) for name, df in metrics.items()]
    cells = run_concurrently(store.spark, jobs)[: len(tables)]
    draft.replace(CELLS, union_all(cells))
    return draft.commit()


def _write_table(draft: Draft, table: ReportTable) -> DataFrame:
    """Write the formatted table and return its cells, computing the values only once."""
    materialized = replace(table, numbers=materialize(table.numbers))
    draft.replace(PREFIX + table.name, materialized.formatted())
    return materialized.cells()
