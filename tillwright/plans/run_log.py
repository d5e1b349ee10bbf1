"""Quality gate metrics for every gated report run, whether published or rejected.

The log is a separate publication inside the report's folder, so a rejected run can append to it
without modifying the report.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, desc, lit, struct

from tillwright.errors import QualityGateError
from tillwright.operators import gates
from tillwright.storage.publication import Publication
from tillwright.storage.scratch import materialize

RUN_LOG = "run_log"
_PRODUCTS_IN_MESSAGE = 20


@dataclass(frozen=True)
class GateFigures:
    """Quality gate metrics and unmatched products for a single run."""

    sources: Sequence[str]
    counts: Row
    unmatched: DataFrame

    @classmethod
    def of(cls, sales: DataFrame, sources: Sequence[str]) -> "GateFigures":
        """Compute all three gates' metrics in one scan; list any unmatched products in a second."""
        counts = gates.sales_report(sales, sources).first()
        if not counts.unmatched_rows:
            # The empty DataFrame only provides a schema for the log and does not trigger a scan.
            return cls(sources, counts, gates.unmatched_products(sales.limit(0)))
        return cls(
            sources, counts, materialize(gates.unmatched_products(sales), "unmatched")
        )

    def enforce(self) -> None:
        """Raise :class:`QualityGateError` for the first gate that fails."""
        for gate in gates.sales_gates(self.sources):
            if failures := gate.failures(self.counts):
                raise QualityGateError(gate.name, failures, self._name_products())

    def log(self, output_dir: str, published: bool) -> None:
        """Append all metrics and unmatched products to the log under the next run number."""
        spark = self.unmatched.sparkSession
        draft = _log_publication(spark, output_dir).draft()
        metric_structs = [
            struct(
                *map(lit, [gate.name, metric, None, self.counts[metric], not failures])
            )
            for gate, metrics in gates.sales_gates(self.sources).items()
            for failures in [gate.failures(self.counts)]
            for metric in metrics
        ]
        metrics_df = spark.tvf.inline(array(*metric_structs))
        metrics_df = metrics_df.toDF(
            "gate", "metric", "product_id", "value", "gate_passed"
        )
        unmatched_df = self.unmatched.selectExpr(
            "'enrichment'", "'unmatched_product_id'", "product_id", "row_count", "false"
        )
        entries = metrics_df.union(unmatched_df).select(
            lit(draft.number).alias("run_no"), "*", lit(published).alias("published")
        )
        draft.append(RUN_LOG, entries)
        draft.merge_small_parts()
        draft.commit()

    def _name_products(self) -> str:
        if not self.counts.unmatched_rows:
            return ""
        products = self.unmatched.orderBy(desc("row_count"), "product_id")
        ids = [row.product_id for row in products.take(_PRODUCTS_IN_MESSAGE)]
        return (
            f"unmatched products, all of which are in {RUN_LOG}, include {ids}"
            if ids
            else ""
        )


def read_run_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read a report's run log, with one row per run, gate, metric and unmatched product."""
    return _log_publication(spark, output_dir).current().read(RUN_LOG)


def _log_publication(spark: SparkSession, output_dir: str) -> Publication:
    return Publication(spark, f"{output_dir}/{RUN_LOG}", fixed_paths=False)
