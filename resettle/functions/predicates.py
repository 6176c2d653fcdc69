"""Row predicates used to build migration scopes.

They are column expressions rather than filters because audits need them as flags. When used in ``where``,
they are pushed down to the Parquet or database scan.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def belongs_to_tenant(company_id: int) -> Column:
    """Match rows owned by the given company. Rows with a null ``company_id`` do not match."""
    return F.col("company_id") == company_id


def is_shared() -> Column:
    """Match rows with a null ``company_id``, which are shared by all companies."""
    return F.isnull("company_id")


def belongs_to_tenant_or_shared(company_id: int) -> Column:
    """Match rows that are owned by the given company or shared."""
    return belongs_to_tenant(company_id) | is_shared()


def is_non_seed(last_seed_id: int) -> Column:
    """Match rows created after the system's seed data."""
    return F.col("id") > last_seed_id


def is_tenant_created_or_shared(company_id: int, last_seed_id: int) -> Column:
    """Match the company's non-seed rows and all shared rows, including shared seed data."""
    return (belongs_to_tenant(company_id) & is_non_seed(last_seed_id)) | is_shared()


def is_attached_to(model: str, field: str | None = None) -> Column:
    """Match attachments of the given model, optionally restricted to one field."""
    matches_model = F.col("res_model") == model
    return (
        matches_model
        if field is None
        else matches_model & (F.col("res_field") == field)
    )


def is_active() -> Column:
    """Match rows that are not archived. A null ``active`` flag is treated as archived."""
    return F.col("active").eqNullSafe(True)


def has_payload(content: Column) -> Column:
    """Check whether ``content`` is non-null and non-empty."""
    return content.isNotNull() & (F.length(content) > 0)
