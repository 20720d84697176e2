"""Build all models and publish them to the `staging`, `intermediate` and `marts` schemas."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from watchmart import folders
from watchmart.models import activity, content, customers, search, views
from watchmart.models.staging import Staging
from watchmart.operators.literals import create_literal_df
from watchmart.operators.unions import union_by_name
from watchmart.settings import DEFAULT_SETTINGS, ReportSettings
from watchmart.sinks.publish import register_current_version, publish_view
from watchmart.sinks.stored import VersionedTable
from watchmart.sources.schemas import VIEW_TABLES
from watchmart.workspace import run_in_parallel, scratch_scope


class ViewModel(NamedTuple):
    """A model that only projects and filters a staging model, so it does not need to be materialized."""

    base: str
    columns: Sequence[str] = ("*",)
    where: str = "true"


MONTH_VIEW_MODELS = {
    table.replace("views_", "clean_"): ViewModel(
        "stack_monthly_views", ("* EXCEPT (report_month)",), f"report_month = {month}"
    )
    for month, table in VIEW_TABLES.items()
}
FACT_VIEW_MODELS = {
    "contract_bridge": ViewModel("clean_contracts", ("contract", "mac", "user_id")),
    "content_facts": ViewModel("clean_content_logs"),
    "search_facts": ViewModel("clean_search_logs", search.SEARCH_FACT_COLUMNS),
    "view_facts": ViewModel("stack_monthly_views", where=views.IS_VIEW_FACT),
}
VIEW_MODELS = MONTH_VIEW_MODELS | FACT_VIEW_MODELS

LAYERS = {
    "staging": (
        "clean_contracts",
        "clean_registrations",
        "clean_keyword_map",
        "clean_search_logs",
        "clean_content_logs",
        "stack_monthly_views",
        *MONTH_VIEW_MODELS,
    ),
    "intermediate": (
        *FACT_VIEW_MODELS,
        "user_spine",
        "keyword_dimension",
        "monthly_top_search",
        "view_summary",
        "device_summary",
        "loyalty_metrics",
    ),
    "marts": ("content_stats", "search_taste", "customer_360"),
}
LAYER_BY_MODEL = {model: layer for layer, models in LAYERS.items() for model in models}

# Catalog schema for the tables that back the staging and intermediate views.
BACKING_SCHEMA = "model_store"


class Warehouse:
    """Versioned model builds, stored at `<folder>/version-<n>/<layer>/<model>`. Only complete builds are visible.

    Models that require a shuffle are materialized, even those published as views. Otherwise a view that deduplicates
    a log would repeat that work on every read, and the customer mart alone reads each log several times.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._builds = VersionedTable(spark, folder)
        self._by_build: dict[str, dict[str, VersionedTable]] = {}

    def build(
        self,
        staging: Staging,
        settings: ReportSettings = DEFAULT_SETTINGS,
        only: Collection[str] | None = None,
    ) -> None:
        """Materialize the staging models, then all downstream models or just those in `only`.

        Published tables and views keep serving the previous data until `publish` is called.
        """
        if unknown_models := set(only or ()) - LAYER_BY_MODEL.keys():
            raise ValueError(f"there are no models {sorted(unknown_models)}")
        with self._builds.next_version() as build_path, scratch_scope():
            self._build(build_path, staging, settings, only)
            folders.create_marker_file(self.spark, f"{build_path}/_SUCCESS")

    def read(self, model: str) -> DataFrame:
        """Read a model from the latest build, whether or not it is published."""
        if model in VIEW_MODELS:
            base_model, columns, predicate = VIEW_MODELS[model]
            return self.read(base_model).filter(predicate).selectExpr(*columns)
        return self._latest()[model].read()

    def publish(self) -> None:
        """Point `<layer>.<model>` to the latest build: a table for each mart, a view for every other model."""
        tables = self._latest()
        if missing_models := [
            model for model, table in tables.items() if not table.exists()
        ]:
            raise FileNotFoundError(
                f"{missing_models} have not been built in {self.folder}"
            )
        run_in_parallel(
            self.spark, lambda model: self._publish_stored(model, tables[model]), tables
        )
        run_in_parallel(self.spark, self._publish_selection, VIEW_MODELS)

    def inventory(self) -> DataFrame:
        """Return the layer, kind and row count of every model, read from its published table or view."""
        entries = [
            (model, layer, "table" if layer == "marts" else "view")
            for model, layer in LAYER_BY_MODEL.items()
        ]

        def tag_rows(model: str) -> DataFrame:
            return self.spark.table(_catalog_name(model)).select(
                lit(model).alias("model")
            )

        counts = dict(
            union_by_name(run_in_parallel(self.spark, tag_rows, LAYER_BY_MODEL))
            .groupBy("model")
            .count()
            .collect()
        )
        rows = [(*entry, counts.get(entry[0], 0)) for entry in entries]
        return create_literal_df(
            self.spark,
            rows,
            "model string, layer string, kind string, row_count bigint",
        )

    def _build(
        self,
        build_path: str,
        staging: Staging,
        settings: ReportSettings,
        only: Collection[str] | None,
    ) -> None:
        tables = self._tables_in(build_path)

        def write_models(models: Mapping[str, DataFrame]) -> list[DataFrame]:
            return run_in_parallel(
                self.spark, lambda model: tables[model].replace(models[model]), models
            )

        contracts, registrations, keyword_map, searches, content_logs, monthly_views = (
            write_models(
                {
                    "clean_contracts": staging.contracts(),
                    "clean_registrations": staging.registrations(),
                    "clean_keyword_map": staging.keyword_map(),
                    "clean_search_logs": staging.searches(),
                    "clean_content_logs": staging.content(),
                    "stack_monthly_views": staging.views(),
                }
            )
        )
        rollups = customers.Rollups.of_cleaned(
            contracts, registrations, keyword_map, searches, content_logs, monthly_views
        ).materialized(already_stored=("contracts", "registrations"))
        downstream_models = {
            "customer_360": customers.customer_360(rollups, settings),
            "loyalty_metrics": activity.loyalty_metrics(rollups.timeline(settings)),
            "search_taste": rollups.search_taste(settings),
            "content_stats": content.content_stats(rollups.content_months),
            "user_spine": customers.user_spine(
                registrations, contracts, rollups.search_months, rollups.views
            ),
            "device_summary": customers.device_summary(
                contracts, searches, registrations, rollups.views
            ),
            "keyword_dimension": rollups.keyword_dimension,
            "monthly_top_search": search.monthly_top_search(rollups.search_months),
            "view_summary": views.view_summary(rollups.views),
        }
        write_models(
            {
                model: df
                for model, df in downstream_models.items()
                if only is None or model in only
            }
        )

    def _latest(self) -> dict[str, VersionedTable]:
        if (build_path := self._builds.location()) is None:
            raise FileNotFoundError(f"nothing has been built in {self.folder}")
        return self._tables_in(build_path)

    def _tables_in(self, path: str) -> dict[str, VersionedTable]:
        if path not in self._by_build:
            persisted = (model for model in LAYER_BY_MODEL if model not in VIEW_MODELS)
            self._by_build[path] = {
                m: VersionedTable(self.spark, f"{path}/{LAYER_BY_MODEL[m]}/{m}")
                for m in persisted
            }
        return self._by_build[path]

    def _publish_stored(self, model: str, table: VersionedTable) -> None:
        if LAYER_BY_MODEL[model] == "marts":
            register_current_version(table, _catalog_name(model))
        else:
            register_current_version(table, f"{BACKING_SCHEMA}.{model}")
            publish_view(
                self.spark,
                _catalog_name(model),
                f"SELECT * FROM {BACKING_SCHEMA}.{model}",
            )

    def _publish_selection(self, model: str) -> None:
        base_model, columns, predicate = VIEW_MODELS[model]
        query = f"SELECT {', '.join(columns)} FROM {_catalog_name(base_model)} WHERE {predicate}"
        publish_view(self.spark, _catalog_name(model), query)


def _catalog_name(model: str) -> str:
    return f"{LAYER_BY_MODEL[model]}.{model}"
