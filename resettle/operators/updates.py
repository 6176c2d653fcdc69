"""Apply partial updates to a table's rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resettle.operators.rules import ensure_reason_column


def update_by_key(
    df: DataFrame,
    patch_df: DataFrame,
    fields: Sequence[str],
    log_cols: Sequence[str] = (),
) -> DataFrame:
    """Overwrite ``fields``, even with nulls, on the rows whose ``id`` is in ``patch_df``. Nothing is inserted.

    A patch row with a ``reason`` is rejected and leaves its target row unchanged. The result has an extra
    ``last_patch`` struct holding the patch's reason and ``log_cols``, or null if the row had no patch.
    """
    flagged_df = ensure_reason_column(patch_df).withColumn("_patched", F.lit(True))
    joined_df = df.selectExpr("id", "struct(*) AS _stored").join(
        flagged_df, "id", "left"
    )
    column_exprs = (
        (
            f"if(_patched AND reason IS NULL, `{name}`, _stored.`{name}`)"
            if name in fields
            else f"_stored.`{name}`"
        )
        for name in df.columns
    )
    return joined_df.selectExpr(
        *(f"{expr} AS `{name}`" for name, expr in zip(df.columns, column_exprs)),
        f"if(_patched, struct({', '.join(['reason', *log_cols])}), NULL) AS last_patch",
    )
