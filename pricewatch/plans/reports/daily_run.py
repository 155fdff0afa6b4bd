"""End-to-end daily pipeline: ingest exports, write reports and queue notifications."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    concat,
    get,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from pricewatch.functions.dates import run_date
from pricewatch.functions.notices import attachment_name
from pricewatch.functions.nulls import all_not_null
from pricewatch.operators.filters import keep_restricted
from pricewatch.operators.joins import join_lookup
from pricewatch.operators.notices import (
    DEFAULT_NOTICE_CONFIG,
    Wording,
    build_notification_outbox,
)
from pricewatch.operators.state import derive_restricted_state, derive_violation_state
from pricewatch.operators.summaries import (
    build_daily_summary,
    build_restricted_client_rows,
    summarise_sections_by_client,
    summarise_sections_by_representative,
)
from pricewatch.plans.history.loading import load_exported_days, get_stored_history
from pricewatch.settings import (
    DEFAULT_PRODUCT_PREFIXES,
    LAST_EXPORT_DATE,
    PRICE_REPORT_TITLE,
    RESTRICTED_REPORT_TITLE,
    ProductMarks,
)
from pricewatch.sinks.outbox import write_outbox
from pricewatch.sinks.reports import ROWS_PER_FILE, write_summary_report
from pricewatch.sinks.workbooks import (
    client_workbooks,
    publish_workbooks,
    read_workbook_manifest,
    workbook_name,
)
from pricewatch.sources.schemas import STATE_SCHEMA
from pricewatch.sources.tables import Tables
from pricewatch.storage.folders import run_once
from pricewatch.storage.parquet import (
    date_partition_path,
    read_parquet_like,
    save_table,
)
from pricewatch.storage.scratch import output_folder


def daily_compliance_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = LAST_EXPORT_DATE,
    wording: Wording = DEFAULT_NOTICE_CONFIG,
    rows_per_file: int = ROWS_PER_FILE,
    title: str = PRICE_REPORT_TITLE,
    client_title: str = RESTRICTED_REPORT_TITLE,
    marks: ProductMarks = DEFAULT_PRODUCT_PREFIXES,
) -> DataFrame:
    """Load the exports, rebuild both state tables, write the reports and queue notifications.

    Completed stages are recorded per run date, so a rerun resumes at the first incomplete stage and
    never queues duplicate notifications. Returns the size and severity of each report section.
    """
    as_of = run_date(as_of)
    tables = Tables(spark, data_dir)
    output_path = output_folder(spark, out_dir)
    pipeline = DailyRun(
        spark,
        tables,
        output_path,
        as_of,
        wording,
        rows_per_file,
        title,
        client_title,
        marks,
    )
    pipeline.run()
    return pipeline.overview()


@dataclass
class DailyRun:
    """Pipeline stages for one run date. Stages share data only through the output directory."""

    spark: SparkSession
    tables: Tables
    out_dir: str
    as_of: date
    wording: Wording
    rows_per_file: int
    title: str
    client_title: str
    marks: ProductMarks

    def run(self) -> None:
        """Run the stages in order, skipping any that have already completed."""
        stages = (
            self.load_exports,
            self.rebuild_states,
            self.write_summary,
            self.write_client_reports,
            self.queue_notices,
        )
        for stage in stages:
            run_once(
                self.spark, f"{self._folder('finished_stages')}/{stage.__name__}", stage
            )

    def load_exports(self) -> None:
        """Validate the exports and overwrite the dates they cover in the stored history."""
        load_exported_days(self.tables, self.out_dir)

    def rebuild_states(self) -> None:
        """Derive both state tables from the stored history."""
        violation_state = derive_violation_state(self._history, self.as_of)
        restricted_state = derive_restricted_state(
            self._restricted_history(), self.as_of
        )
        save_table(violation_state, self._folder("daily_violation_state"))
        save_table(restricted_state, self._folder("daily_restricted_state"))

    def write_summary(self) -> None:
        """Write the price summary."""
        write_summary_report(
            self._summary, f"{self.out_dir}/summary", self.as_of, self.title
        )

    def write_client_reports(self) -> None:
        """Write the restricted listings as a table, and as one workbook per client."""
        state = self._state("daily_restricted_state")
        restricted = build_restricted_client_rows(
            self._restricted_history(), state, self.as_of
        )
        saved_rows = save_table(restricted, self._folder("restricted_listings"))
        workbooks, manifest = client_workbooks(
            saved_rows, self.as_of, self.rows_per_file, self.client_title
        )
        publish_workbooks(workbooks, manifest, self._folder("client_workbooks"))

    def queue_notices(self) -> None:
        """Queue one notification for each recipient of a new report.

        ``attachment_paths`` lists all of a report's workbooks, ordered by part rather than name.
        """
        workbook_dir = self._folder("client_workbooks")
        manifest = read_workbook_manifest(self.spark, workbook_dir)
        attachment = struct(
            "part", concat(lit(f"{workbook_dir}/"), "path").alias("path")
        )
        reports = (
            manifest.groupBy(workbook_name("report_key").alias("file_name"))
            .agg(sort_array(collect_list(attachment))["path"].alias("attachment_paths"))
            .withColumn("attachment_path", get("attachment_paths", 0))
        )
        recipients = join_lookup(self._recipients(), reports, ["file_name"], "inner")
        outbox = build_notification_outbox(
            recipients, manifest, self.as_of, self.wording, "attachment_paths"
        )
        write_outbox(outbox, f"{self.out_dir}/outbox", self.as_of)

    def overview(self) -> DataFrame:
        """Return one row per section of the stored reports."""
        summary = read_parquet_like(self._summary, self._folder("summary"))
        restricted = self.spark.read.parquet(self._folder("restricted_listings"))
        client_sections = summarise_sections_by_client(restricted).withColumns(
            {"report": lit("restricted"), "file_name": workbook_name("report_key")}
        )
        sections = (
            summarise_sections_by_representative(summary)
            .select(lit("summary").alias("report"), "*")
            .unionByName(client_sections, allowMissingColumns=True)
        )
        recipient_counts = (
            self._recipients()
            .filter(all_not_null("file_name"))
            .groupBy("file_name")
            .count()
        )
        return (
            join_lookup(sections, recipient_counts, ["file_name"])
            .withColumn("recipient_count", zeroifnull("count"))
            .drop("report_key", "file_name", "count")
        )

    @cached_property
    def _history(self) -> DataFrame:
        return get_stored_history(self.spark, self.out_dir).read()

    @cached_property
    def _summary(self) -> DataFrame:
        state = self._state("daily_violation_state")
        return build_daily_summary(self._history, state, self.as_of, self.marks)

    def _restricted_history(self) -> DataFrame:
        return keep_restricted(self._history, self.marks.restricted_prefix)

    def _recipients(self) -> DataFrame:
        file_name = attachment_name().alias("file_name")
        return self.tables.recipients().select("address", "cc", file_name)

    def _state(self, name: str) -> DataFrame:
        return self.spark.read.schema(STATE_SCHEMA).parquet(self._folder(name))

    def _folder(self, name: str) -> str:
        return date_partition_path(f"{self.out_dir}/{name}", self.as_of)
