"""Incrementally update z-score baselines per merchant category from monthly loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, explode, expr, lit

from oddsift.errors import JobError
from oddsift.jobs.layout import OutputLayout
from oddsift.operators.zscore import Z_THRESHOLD
from oddsift.plans.transactions import deduplicate_records
from oddsift.sources.scratch import materialize, temporary_tables
from oddsift.sources.tables import SourceFiles
from oddsift.sources.versioned import VersionedTable

_MOMENTS = "struct<n: bigint, mean: double, squares: double, low: double, high: double>"
_LOAD_MONTH_SQL = "date_format(posted_at, 'yyyy-MM') AS load_month"
# Merge the moments of two sets of amounts with the parallel variance algorithm (Chan, Golub and LeVeque, 1979).
_MERGE_MOMENTS_SQL = """(a, b) -> if(a IS NULL, b, named_struct(
    'n', a.n + b.n,
    'mean', a.mean + (b.mean - a.mean) * b.n / (a.n + b.n),
    'squares', a.squares + b.squares + pow(b.mean - a.mean, 2) * a.n * b.n / (a.n + b.n),
    'low', least(a.low, b.low),
    'high', greatest(a.high, b.high)
))"""


class CategoryBaselines:
    """Per-load and cumulative moments for each category, where a load is one month of ``posted_at``.

    A file manifest tracks the loads in each source file, and each load stores a fingerprint (``edition``) of its
    input files. A load is never considered final: it is reaggregated whenever a file adds rows to it.
    """

    def __init__(self, output: OutputLayout):
        self.spark = output.spark
        self.contents = VersionedTable(
            output.models.subfolder("payment_files"),
            "file_name string, stamp bigint, load_month string, noted int",
        )
        self.table = VersionedTable(
            output.models.subfolder("category_baselines"),
            f"load_month string, edition bigint, merchant_category string, own {_MOMENTS}, so_far {_MOMENTS}",
        )

    def catch_up(self, source_dir: str) -> None:
        """Merge the loads affected by new or modified ``payments`` files, oldest first.

        Only the files of those loads are read. For a late-arriving load, later baselines are recomputed from
        their stored moments. Files may be archived, but their loads can then no longer accept new rows.
        """
        source_files = SourceFiles.find(self.spark, source_dir, "payments")
        with temporary_tables(self.spark):
            listing_df = materialize(source_files.listing())
            self._note_contents(source_files, listing_df)
            loads_df = (
                self.contents.read()
                .select(
                    "load_month",
                    "file_name",
                    F.max("noted").over(Window.partitionBy("file_name")).alias("noted"),
                )
                .distinct()
                .join(listing_df.select("file_name", "path"), "file_name", "left")
                .groupBy("load_month")
                .agg(
                    expr("bit_xor(xxhash64(file_name, noted)) AS edition"),
                    expr("collect_set(path) AS paths"),
                    expr("min(if(path IS NULL, file_name, NULL)) AS gone"),
                )
                .filter("load_month IS NOT NULL")
            )
            pending_loads = sorted(
                loads_df.join(
                    self.table.read(), ["load_month", "edition"], "left_anti"
                ).collect()
            )
            for load in pending_loads:
                if load.gone:
                    raise JobError(
                        f"load {load.load_month} has new rows, but its earlier file {load.gone} is gone"
                    )
            if pending_loads:
                payments_df = source_files.read(
                    sorted({path for load in pending_loads for path in load.paths})
                )
                moments_df = materialize(
                    _compute_moments(
                        payments_df, [load.load_month for load in pending_loads]
                    )
                )
                for load in pending_loads:
                    self._merge(
                        moments_df.filter(col("load_month") == load.load_month),
                        load.load_month,
                        load.edition,
                    )

    def history(self) -> DataFrame:
        """Return each category's baseline as of each load, with the upper amount threshold for z-score flagging."""
        return (
            self.table.read()
            .filter("merchant_category IS NOT NULL AND so_far IS NOT NULL")
            .selectExpr(
                "load_month",
                "merchant_category",
                "so_far.n AS amount_count",
                "so_far.mean AS mean_amount",
                "sqrt(try_divide(if(so_far.low = so_far.high, 0d, so_far.squares), so_far.n - 1)) AS std_amount",
                f"mean_amount + {Z_THRESHOLD} * std_amount AS upper_threshold",
            )
        )

    def _note_contents(self, source_files: SourceFiles, listing_df: DataFrame) -> None:
        changed_files_df = listing_df.join(
            self.contents.read(), ["file_name", "stamp"], "left_anti"
        )
        paths = [row.path for row in changed_files_df.select("path").collect()]
        if paths:
            file_months_df = (
                source_files.read(paths)
                .selectExpr("file_name", _LOAD_MONTH_SQL)
                .distinct()
            )
            version = _next_version(self.contents)
            manifest_updates_df = changed_files_df.join(
                file_months_df, "file_name", "left"
            ).withColumn("noted", lit(version))
            self.contents.write_changes(manifest_updates_df, version)

    def _merge(self, moments_df: DataFrame, month: str, fingerprint: int) -> None:
        """Replace a load's stored moments and recompute each category's cumulative moments across all loads."""
        stored_df = self.table.read()
        previous_counts_df = stored_df.filter(col("load_month") == month).selectExpr(
            "merchant_category", "own.n AS had"
        )
        if (
            not previous_counts_df.join(moments_df, "merchant_category", "left")
            .filter("had > nvl(own.n, 0)")
            .isEmpty()
        ):
            raise JobError(
                f"the files of load {month} now hold fewer payments than were merged before"
            )
        other_loads_df = (
            stored_df.filter(col("load_month") != month)
            .filter("edition IS NOT NULL")
            .drop("so_far")
        )
        loads_df = other_loads_df.unionByName(
            moments_df.withColumn("edition", lit(fingerprint).cast("long"))
        )
        months = loads_df.agg(collect_set("load_month")).first()[0]
        category_months_df = (
            loads_df.select("merchant_category")
            .distinct()
            .withColumn("load_month", explode(lit(months)))
        )
        moments_to_date = collect_list("own").over(
            Window.partitionBy("merchant_category").orderBy("load_month")
        )
        merged_df = (
            category_months_df.dropna()
            .join(loads_df, ["merchant_category", "load_month"], "full")
            .withColumn("until_now", moments_to_date)
            .withColumn(
                "so_far",
                expr(
                    f"aggregate(until_now, cast(NULL AS {_MOMENTS}), {_MERGE_MOMENTS_SQL})"
                ),
            )
        )
        self.table.write_snapshot(merged_df, _next_version(self.table))


def _compute_moments(payments_df: DataFrame, months: list[str]) -> DataFrame:
    """Compute moments per load and category. Null categories are kept so that loads without amounts are still recorded."""
    amounts_df = payments_df.selectExpr(
        _LOAD_MONTH_SQL,
        "transaction_id",
        "merchant_category",
        "transaction_amount AS x",
    )
    moments_sql = "struct(count(x), avg(x), count(x) * var_pop(x), min(x), max(x))"
    return (
        deduplicate_records(amounts_df.filter(col("load_month").isin(months)), "x")
        .groupBy("load_month", "merchant_category")
        .agg(
            expr(
                f"cast(if(count(x) > 0 AND merchant_category IS NOT NULL, {moments_sql}, NULL) AS {_MOMENTS}) AS own"
            )
        )
    )


def _next_version(table: VersionedTable) -> int:
    return (table.latest_version() or 0) + 1
