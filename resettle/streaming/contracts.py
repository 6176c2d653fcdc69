"""Stream contracts and their attachments through the same transformations as the batch flows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.flows.contracts import map_contract_fields, remap_contract_links
from resettle.flows.files import (
    contract_owners,
    is_contract_file,
    validate_contract_files,
    with_contract_payload,
)
from resettle.flows.reasons import EMPLOYEE_UNMAPPED
from resettle.operators.rules import accepted, apply_reject_rules, build_reject_log
from resettle.plans.migration import Migration
from resettle.settings import DEFAULT_SETTINGS, Settings
from resettle.sources.schemas import to_ddl
from resettle.sources.scope import in_scope
from resettle.sources.tables import SourceLike
from resettle.store import Step, TableStore
from resettle.streaming.runner import AVAILABLE_NOW, TriggerConfig, cached, run_stream
from resettle.targets.models import (
    ATTACHMENT,
    CONTRACT,
    DEPARTMENT,
    EMPLOYEE,
    FIELDS,
    JOB,
)


def stream_contracts(
    spark: SparkSession,
    source: SourceLike,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerConfig = AVAILABLE_NOW,
    target_dir: str | None = None,
) -> DataFrame:
    """Transform the company's incoming contracts, remapping foreign keys against a static target.

    Valid rows are appended to ``arrived_contracts``, and rejected rows to the reject log with all their fields.
    Returns all contracts processed so far with their ``outcome``: ``loaded``, ``no_employee`` or ``wage_unfit``.
    """
    migration = Migration.under_way(spark, source, target_dir, settings)
    store = TableStore(spark, output_dir)
    crosswalks = {
        model: migration.target.crosswalk(model)
        for model in (EMPLOYEE, DEPARTMENT, JOB)
    }
    fields = FIELDS[CONTRACT]

    def write_batch(batch: DataFrame, step: Step) -> None:
        mapped = map_contract_fields(
            batch.withColumn("has_wage", F.isnotnull("wage")), settings
        )
        validated = apply_reject_rules(
            remap_contract_links(mapped, crosswalks.get),
            {"wage_unfit": "has_wage AND wage IS NULL"},
        )
        with cached(validated):
            step.append(
                "arrived_contracts", accepted(validated).selectExpr(*fields, "warning")
            )
            step.append(
                "rejects/stream_contracts",
                build_reject_log(validated, "stream_contracts", *fields),
            )

    stream_df = migration.source.stream("hr_contract", pace.files_per_batch).filter(
        in_scope("hr_contract", settings)
    )
    with cached(*crosswalks.values()):
        run_stream(stream_df, store, "stream_contracts", write_batch, pace)

    output_cols = [
        "old_id",
        "employee_id",
        "department_id",
        "job_id",
        "date_start",
        "wage",
    ]
    loaded = store.read("arrived_contracts", to_ddl(fields)).selectExpr(
        *output_cols, "'loaded' AS outcome"
    )
    rejects = store.read(
        "rejects/stream_contracts", to_ddl({**fields, "reason": "string"})
    )
    return loaded.union(
        rejects.selectExpr(
            *output_cols, f"if(reason = '{EMPLOYEE_UNMAPPED}', 'no_employee', reason)"
        )
    )


def stream_contract_attachments(
    spark: SparkSession,
    source: SourceLike,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerConfig = AVAILABLE_NOW,
    target_dir: str | None = None,
) -> DataFrame:
    """Fetch and encode the company's contract files as their attachment rows arrive.

    Rows are appended to ``arrived_attachments`` or the reject log. Returns all attachments processed so far
    with their ``outcome``: ``loaded``, ``file_missing`` or ``owner_unmapped``.
    """
    migration = Migration.under_way(spark, source, target_dir, settings)
    store = TableStore(spark, output_dir)
    files = migration.source.files()
    owners = contract_owners(migration.source, migration.target, settings)
    fields = {"attachment_id": "bigint", **FIELDS[ATTACHMENT]}

    def write_batch(batch: DataFrame, step: Step) -> None:
        validated = validate_contract_files(batch, owners, files)
        with cached(validated):
            step.append(
                "rejects/stream_contract_attachments",
                build_reject_log(validated, "stream_contract_attachments"),
            )
            step.append(
                "arrived_attachments",
                with_contract_payload(accepted(validated), files).select(*fields),
            )

    stream_df = migration.source.stream("ir_attachment", pace.files_per_batch).filter(
        is_contract_file()
    )
    with cached(owners):
        run_stream(stream_df, store, "stream_contract_attachments", write_batch, pace)

    loaded = store.read("arrived_attachments", to_ddl(fields))
    rejects = store.read(
        "rejects/stream_contract_attachments", "source_key bigint, reason string"
    )
    return loaded.selectExpr(
        "attachment_id", "'loaded' AS outcome", "res_id AS contract_id", "datas"
    ).union(rejects.selectExpr("source_key", "reason", "NULL", "NULL"))
