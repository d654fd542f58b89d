"""User catalogues of trading systems: validation and naming.

A spec is ``(spec_id, team_a, team_b)``; a null team means empty.  Specs are
checked with array expressions, so a catalogue of any size is validated on
the cluster.  Only the distinct valid systems are brought to the driver, to
become the literal weight array that scores them, and their number is
checked against a bound first.
"""

from __future__ import annotations

from itertools import islice
from typing import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.systems import DIVISOR_LENGTHS, System, make_system

# Systems scored together: they become one literal array in the plan.
BLOCK_SYSTEMS = 1000


def _teams() -> tuple[Column, Column]:
    empty = F.array().cast("array<int>")
    return F.coalesce(F.col("team_a"), empty), F.coalesce(F.col("team_b"), empty)


def _name(a: Column, b: Column) -> Column:
    def part(team: Column) -> Column:
        return F.array_join(F.transform(team, lambda n: F.concat(n.cast("string"), F.lit("_"))), "")
    return F.concat(part(a), F.when(F.size(b) > 0, F.concat(F.lit("vs_"), part(b))).otherwise(F.lit("")))


def validate_specs(specs: DataFrame) -> DataFrame:
    """One row per spec: spec_id, valid, reason ('empty', 'null_length',
    'bad_length' or null), system (name of a valid spec) and duplicate_of
    (smallest spec_id of a valid spec with the same name, when that is
    another spec).  Also keeps team_a and team_b (nulls as empty)."""
    a, b = _teams()
    allowed = F.array(*[F.lit(n) for n in DIVISOR_LENGTHS])
    both = F.concat(a, b)
    reason = (F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit("empty"))
              .when(F.exists(both, lambda n: n.isNull()), F.lit("null_length"))
              .when(F.exists(both, lambda n: ~F.array_contains(allowed, n)), F.lit("bad_length")))
    x = specs.select("spec_id", a.alias("team_a"), b.alias("team_b"), reason.alias("reason"))
    x = x.withColumn("valid", F.col("reason").isNull())
    x = x.withColumn("system", F.when(F.col("valid"), _name(F.col("team_a"), F.col("team_b"))))
    first = (x.where(F.col("valid")).groupBy("system")
             .agg(F.min("spec_id").alias("first_id")))
    x = x.join(first, "system", "left")
    dup = F.when(F.col("first_id") != F.col("spec_id"), F.col("first_id"))
    return x.select("spec_id", "valid", "reason", "system", dup.alias("duplicate_of"),
                    "team_a", "team_b")


def system_spec_validation(specs: DataFrame) -> DataFrame:
    return validate_specs(specs).select("spec_id", "valid", "reason", "system", "duplicate_of")


def rejected_specs(specs: DataFrame) -> DataFrame:
    """Specs that a backtest of the catalogue sets aside, each with its reason."""
    return validate_specs(specs).where(~F.col("valid")).select("spec_id", "reason")


def catalogue_blocks(checked: DataFrame, block: int = BLOCK_SYSTEMS) -> Iterator[list[System]]:
    """Distinct valid systems of a validated catalogue in blocks, by name.

    The catalogue may have any size: it is read partition by partition, and
    only one block of systems is held at a time.
    """
    rows = (checked.where(F.col("valid")).dropDuplicates(["system"])
            .select("system", "team_a", "team_b").orderBy("system").toLocalIterator())
    while part := list(islice(rows, block)):
        yield [make_system(list(r.team_a), list(r.team_b)) for r in part]
