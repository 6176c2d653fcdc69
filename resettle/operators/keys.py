"""Remap legacy keys to the ids assigned to the same records in the target."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resettle.operators.joins import SkewProfile, lookup_join
from resettle.operators.rules import apply_reject_rules
from resettle.operators.shaping import map_fields


class MissingKeyPolicy(Enum):
    """How to handle a row whose key has no match in the crosswalk. Null keys never match."""

    KEEP = auto()
    CLEAR = auto()
    DROP = auto()
    REJECT = auto()


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key column, the crosswalk used to remap it and the policy for unmapped keys."""

    column: str
    crosswalk: DataFrame
    on_miss: MissingKeyPolicy = MissingKeyPolicy.CLEAR
    reason: str = "owner_unmapped"


def build_crosswalk(target_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Map each ``old_id`` to one ``new_id``. Duplicates resolve to the lowest id, so lookups never fan out."""
    return (
        target_df.filter("old_id IS NOT NULL")
        .groupBy(*within, "old_id")
        .agg(F.expr("min(id) AS new_id"))
    )


def remap_foreign_keys(
    df: DataFrame, *foreign_keys: ForeignKey, within: Sequence[str] = ()
) -> DataFrame:
    """Replace the legacy id in each foreign key column with its new id.

    Increments ``n_unmapped`` by the number of the row's optional foreign keys (``KEEP`` or ``CLEAR``) that are
    non-null but unmapped. ``within`` lists additional join keys for the crosswalk lookup.
    """
    joined_df, rules = df, {}
    column_exprs = {name: f"`{name}`" for name in df.columns}
    unmapped_exprs = [column_exprs.pop("n_unmapped", "0")]
    profile = SkewProfile(df, *([*within, fk.column] for fk in foreign_keys))
    for fk in foreign_keys:
        id_col = f"_new_{fk.column}"
        crosswalk_df = map_fields(
            fk.crosswalk, within, **{fk.column: "old_id", id_col: "new_id"}
        )
        how = "inner" if fk.on_miss is MissingKeyPolicy.DROP else "left"
        joined_df = lookup_join(
            joined_df, crosswalk_df, [*within, fk.column], how, keys_like=profile
        )
        column_exprs[fk.column] = (
            f"coalesce({id_col}, {fk.column})"
            if fk.on_miss is MissingKeyPolicy.KEEP
            else id_col
        )
        if fk.on_miss is MissingKeyPolicy.REJECT:
            rules[fk.reason] = f"{rules.get(fk.reason, 'false')} OR {fk.column} IS NULL"
        elif fk.on_miss is not MissingKeyPolicy.DROP:
            unmapped_exprs.append(f"int({fk.column} IS NOT NULL AND {id_col} IS NULL)")
    column_exprs["n_unmapped"] = " + ".join(unmapped_exprs)
    remapped_df = joined_df.selectExpr(
        *(f"{expr} AS `{name}`" for name, expr in column_exprs.items())
    )
    return apply_reject_rules(remapped_df, rules) if rules else remapped_df


def fetch_source_fields(
    target_df: DataFrame,
    source_df: DataFrame,
    columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``columns`` from the matching legacy row onto each target record.

    An ``inner`` or ``left_semi`` join keeps only the records with a match in ``source_df``.
    """
    return lookup_join(
        target_df, map_fields(source_df, columns, old_id="id"), "old_id", how
    )


def build_foreign_key_patch(
    target_df: DataFrame, source_df: DataFrame, *foreign_keys: ForeignKey
) -> DataFrame:
    """Build a patch that sets the remapped foreign keys on each record loaded from ``source_df``.

    Runs after all ids are assigned, so forward, mutual and circular references need no special handling.
    """
    columns = [fk.column for fk in foreign_keys]
    remapped_df = remap_foreign_keys(source_df.select("id", *columns), *foreign_keys)
    return fetch_source_fields(
        target_df.select("id", "old_id"), remapped_df, [*columns, "n_unmapped"], "inner"
    )


def cut_links(target_df: DataFrame, deleted_ids: Mapping[str, DataFrame]) -> DataFrame:
    """Build a patch for the records that reference ``deleted_ids``, which is keyed by foreign key column.

    Returns ``id``, those columns with dangling references set to null, and the cleared ids in ``cut``.
    """
    joined_df = target_df.select("id", *deleted_ids)
    profile = SkewProfile(target_df, *([fk] for fk in deleted_ids))
    for fk, ids_df in deleted_ids.items():
        joined_df = lookup_join(
            joined_df,
            ids_df.selectExpr(f"id AS {fk}", f"id AS _gone_{fk}"),
            fk,
            keys_like=profile,
        )
    fk_exprs = (f"if(_gone_{fk} IS NULL, {fk}, NULL) AS {fk}" for fk in deleted_ids)
    cleared_ids_expr = (
        f"array_compact(array({', '.join(f'_gone_{fk}' for fk in deleted_ids)})) AS cut"
    )
    return joined_df.selectExpr("id", *fk_exprs, cleared_ids_expr).filter(
        "size(cut) > 0"
    )
