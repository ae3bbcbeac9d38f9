"""Samples of documents whose tokens follow target shares of several attributes at once.

Documents are counted into cells, one per combination of attributes. Raking scales the
cells' tokens to each attribute's targets in turn until all of them hold (iterative
proportional fitting). A cell never gets more tokens than it has, so what is left of it
is the probability with which each of its documents is drawn.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import cut_lineage

log = logging.getLogger(__name__)

#: Rounds of raking between two checks.
ROUNDS = 3


def wanted_weights(cells: DataFrame, attribute: str, shares: dict[str, float] | None, exponent: float) -> DataFrame:
    """``own`` tokens and ``wanted`` weight of each value of an attribute that occurs."""
    if shares is None:
        wanted = F.pow(F.col("own"), exponent)
    else:
        listed = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
        wanted = F.coalesce(F.get(F.array(listed[F.coalesce(F.col(attribute).cast("string"), F.lit(""))]), F.lit(0)), F.lit(0.0))
    margin = cells.groupBy(F.col(attribute).alias(f"of_{attribute}")).agg(F.sum("tokens").cast("double").alias("own"))
    return margin.withColumnRenamed(f"of_{attribute}", attribute).withColumn("wanted", wanted).withColumnRenamed(attribute, f"of_{attribute}")


def reachable_targets(margin: DataFrame, attribute: str, total: float) -> DataFrame:
    """Tokens ``target_`` of each value that add up to ``total`` as the wanted weights have it.

    A value that would need more tokens than it owns gets all of those, and the others share what is left by their weights.
    Such values come first in order of tokens per weight, so the level that the others share is the highest one met on the way.
    """
    scarce_first = Window.orderBy(F.coalesce(F.try_divide("own", "wanted"), F.lit(float("inf"))), f"of_{attribute}")
    before = scarce_first.rowsBetween(Window.unboundedPreceding, -1)
    left = [F.coalesce(F.sum(name).over(before), F.lit(0.0)) for name in ("own", "wanted")]
    everything = margin.agg(F.sum("wanted")).first()[0] or 0.0
    level = F.when(F.col("wanted") > 0, F.try_divide(F.lit(total) - left[0], F.lit(everything) - left[1]))
    levels = margin.withColumn("level", level)
    highest = levels.agg(F.max("level")).first()[0] or 0.0
    return margin.select(f"of_{attribute}", F.least("own", F.col("wanted") * highest).alias(f"target_{attribute}"))


def rake(cells: DataFrame, attributes: list[str], tolerance: float) -> DataFrame:
    """Add ``weight``, the tokens to draw from each cell, to ``cells`` with ``tokens`` and a column ``target_`` per attribute.

    Ends when the margins miss their targets by at most ``tolerance`` of all drawn tokens. If they stop coming closer, as when
    targets of different attributes contradict each other, a warning says how much is missed.
    """
    missed, cells = float("inf"), cells.withColumn("weight", F.col("tokens").cast("double"))
    while True:
        for attribute in attributes * ROUNDS:
            now = F.sum("weight").over(Window.partitionBy(attribute))
            scaled = F.col("weight") * F.coalesce(F.try_divide(F.col(f"target_{attribute}"), now), F.lit(0.0))
            cells = cells.withColumn("weight", F.least(F.col("tokens").cast("double"), scaled))
        cells = cut_lineage(cells, "raked")
        gaps = [
            cells.groupBy(attribute, f"target_{attribute}").agg(F.sum("weight").alias("weight"))
            .select(F.abs(F.col("weight") - F.col(f"target_{attribute}")).alias("gap"), F.col(f"target_{attribute}").alias("target"))
            for attribute in attributes
        ]
        gap, target = reduce(DataFrame.unionByName, gaps).agg(F.sum("gap"), F.sum("target")).first()
        last, missed = missed, (gap or 0.0) * len(attributes) / (target or 1.0)
        if missed <= tolerance:
            return cells
        if missed > 0.99 * last:
            log.warning("Targets of %s contradict each other: the drawn tokens miss them by %.2f %%", ", ".join(attributes), 100 * missed)
            return cells


def chance_of(key: Column, seed: int) -> Column:
    """A number in [0, 1) that depends only on the key and the seed."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / F.lit(float(1 << 53))


def sample_to_targets(
    docs: DataFrame,
    attributes: list[str],
    tokens: str = "n_tokens",
    key: str = "doc_id",
    targets: dict[str, dict[str, float]] | None = None,
    exponent: float = 0.7,
    keep: float = 0.5,
    tolerance: float = 0.001,
    seed: int = 0,
) -> DataFrame:
    """Add ``probability`` and ``drawn`` to each row so that drawn tokens follow the targets.

    ``targets`` gives shares by attribute and value; values that it leaves out get nothing. An attribute without
    targets gets its own shares raised to ``exponent``, which lifts small values. ``keep`` is the part of all tokens
    to draw, less if the listed values own less. A value whose target asks for more tokens than it owns gives all it has, and
    the others share the rest. Null is a value like any other where shares are raised, and gets nothing from given targets.
    Missing or negative token counts count as 0. Rows with the same key are drawn together if their cells agree, and input
    columns called like the two results are replaced.
    """
    cell = [F.col(name).alias(f"cell_{at}") for at, name in enumerate(attributes)]
    names = [f"cell_{at}" for at in range(len(attributes))]
    size = F.greatest(F.coalesce(F.col(tokens), F.lit(0)), F.lit(0))
    counted = cut_lineage(docs.select(*cell, size.alias("size")).groupBy(*names).agg(F.sum("size").alias("tokens")), "cells")
    margins = [cut_lineage(wanted_weights(counted, name, (targets or {}).get(attribute), exponent), "margins") for name, attribute in zip(names, attributes)]
    owned = [margin.agg(F.sum("own"), F.sum(F.when(F.col("wanted") > 0, F.col("own")))).first() for margin in margins]
    total = min([keep * (owned[0][0] or 0.0), *[listed or 0.0 for _, listed in owned]])
    cells = counted
    for name, margin in zip(names, margins):
        cells = cells.join(reachable_targets(margin, name, total), F.col(name).eqNullSafe(F.col(f"of_{name}"))).drop(f"of_{name}")
    raked = rake(cells, names, tolerance).select(*names, F.coalesce(F.try_divide("weight", "tokens"), F.lit(keep)).alias("probability"))
    same = reduce(Column.__and__, [F.col(f"doc.`{attribute}`").eqNullSafe(F.col(f"cell.{name}")) for name, attribute in zip(names, attributes)])
    passed = [F.col(f"doc.`{name}`") for name in docs.columns if name.lower() not in ("probability", "drawn")]
    chance = F.col("cell.probability")
    return docs.alias("doc").join(raked.alias("cell"), same, "left").select(*passed, chance.alias("probability"), (chance_of(F.col(f"doc.`{key}`"), seed) < chance).alias("drawn"))
