"""Migration flows for the company and its address record. Both already exist in the target, so they are updated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resettle.flows.reasons import TARGET_MISSING
from resettle.operators.shaping import fetch_required_row, set_constants
from resettle.settings import Settings
from resettle.sources.tables import Source
from resettle.targets.changes import Update
from resettle.targets.models import COMPANY, FIELDS, PARTNER
from resettle.targets.tables import Target


def company(source: Source, target: Target, settings: Settings) -> Update:
    """Update the company's name, email and phone. A missing target company produces a reject, not an error."""
    legacy_df = fetch_required_row(
        source.table("res_company"), settings.company_id, "legacy company"
    )
    patch_df = _as_patch(legacy_df, settings.target_company_id - settings.company_id)
    unmatched_df = patch_df.join(target.read(COMPANY), "id", "left_anti").select(
        "source_key"
    )
    return Update(
        COMPANY,
        patch_df,
        list(FIELDS[COMPANY]),
        unmatched=set_constants(unmatched_df, reason=TARGET_MISSING),
    )


def company_partner(source: Source, target: Target, settings: Settings) -> Update:
    """Update the company's address record, which must exist in both systems. Company and country ids are not remapped."""
    legacy_df = fetch_required_row(
        source.table("res_partner"), settings.partner_id, "legacy partner"
    )
    fetch_required_row(
        target.read(PARTNER), settings.target_partner_id, "target partner"
    )
    return Update(
        PARTNER,
        _as_patch(legacy_df, settings.target_partner_id - settings.partner_id),
        list(FIELDS[PARTNER]),
    )


def _as_patch(df: DataFrame, id_offset: int) -> DataFrame:
    # Use an offset: with a literal target id, Spark would plan the update as a nested loop join.
    return df.withColumns({"source_key": F.col("id"), "id": F.col("id") + id_offset})
