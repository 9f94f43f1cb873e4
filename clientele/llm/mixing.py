"""Mixing sources to target weights by hierarchical budgets.

A token budget flows down a tree (domain, language, source) in proportion to
weights.  A branch that can't use its share passes the rest to its siblings, and
only what a whole subtree lacks moves to the branches above.  Each leaf then
takes whole epochs, and from the next one the documents that come first in a
seeded order until its budget is reached.

Only per-leaf totals and histograms of the order are shuffled; texts stay put.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.llm.common import WORD_PATTERN, join_by_size, stored

ORDER_BUCKETS = 4096


def word_tokens(text: Column) -> Column:
    """Words of a text; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _node(levels: dict[str, Column], depth: int) -> Column:
    """Key of a document's node at some depth; nulls are a value of their own."""
    return F.to_json(F.struct(F.lit(depth).alias("depth"), *[c.alias(n) for n, c in list(levels.items())[:depth]]))


def _weight(levels: list[str], weights: dict[str, float]) -> Column:
    path = F.concat_ws("/", *[F.coalesce(F.col(c), F.lit("")) for c in levels])
    known = [F.when(path == name, F.lit(float(w))) for name, w in weights.items()
             if name.count("/") == len(levels) - 1]
    return F.coalesce(*known, F.lit(1.0))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, float],
                 total: float) -> DataFrame:
    """Budget of every leaf: ``leaves`` plus ``budget``.

    ``leaves`` has the level columns and ``capacity``.  ``weights`` maps paths such
    as ``prose``, ``prose/en`` or ``prose/en/web`` to a weight among siblings
    (1 if missing).  The budgets add up to ``total`` or to all capacity.
    """
    given = leaves.withColumn("budget", F.lit(float(total)))
    for depth in range(1, len(levels) + 1):
        parent, node = levels[:depth - 1], levels[:depth]
        children = (given.groupBy(*node).agg(F.sum("capacity").cast("double").alias("room"),
                                             F.first("budget").alias("budget"))
                    .withColumn("weight", _weight(node, weights)))
        # Fill siblings in the order in which a rising common level would cap them.
        siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        capped_at = F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(float("inf"))
        upto = siblings.orderBy("capped_at", *node).rowsBetween(Window.unboundedPreceding, 0)
        children = (children.withColumn("capped_at", capped_at)
                    .withColumn("open", F.sum("weight").over(siblings) - F.sum("weight").over(upto))
                    .withColumn("used", F.sum("room").over(upto)
                                + F.when(F.col("open") > 1e-9, F.col("capped_at") * F.col("open")).otherwise(0.0))
                    .withColumn("full", (F.col("weight") > 0) & (F.col("used") <= F.col("budget"))))
        left = F.col("budget") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(siblings)
        shares = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings)
        share = F.when(F.col("full"), F.col("room")).when(
            F.col("weight") > 0, F.least("room", left * F.col("weight") / shares)).otherwise(0.0)
        children = children.select(*[F.col(c).alias(f"_{c}") for c in node], share.alias("share"))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in node]
        given = (given.join(children, same).withColumn("budget", F.col("share"))
                 .drop("share", *[f"_{c}" for c in node]))
    return given


def draw(docs: DataFrame, levels: dict[str, Column], weights: dict[str, float],
         budget_share: float = 1.0, max_epochs: int = 4, seed: int = 0) -> DataFrame:
    """Rows drawn for the mix: all columns of ``docs`` plus ``_tokens`` and ``_epoch``.

    ``levels`` names the tree's levels from the top, each with the column that
    gives a document's value.  The budget is ``budget_share`` of all tokens.  A
    document is repeated once for every epoch in which it is drawn, ``max_epochs``
    times at most.  Columns of ``docs`` with those two names are replaced.  Null level values form branches of their own; texts without
    words are never drawn; rows that repeat a doc_id are drawn together.
    """
    leaf = _node(levels, len(levels))
    facts = stored(docs.select("doc_id", leaf.alias("leaf"), word_tokens(F.col("text")).alias("tokens"),
                               *[c.cast("string").alias(f"level_{i}") for i, c in enumerate(levels.values())]))
    names = [f"level_{i}" for i in range(len(levels))]
    leaves = stored(facts.groupBy("leaf", *names).agg(F.sum("tokens").alias("supply"))
                    .where("supply > 0").withColumn("capacity", F.col("supply") * max_epochs))
    total = (leaves.agg(F.sum("supply")).first()[0] or 0) * budget_share
    plan = stored(leaf_budgets(leaves, names, weights, total).select(
        "leaf", F.floor(F.col("budget") / F.col("supply") + 1e-9).alias("epochs"), "budget", "supply")
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("epochs") * F.col("supply"))))

    place = lambda doc_id: F.xxhash64(F.col(doc_id), F.lit(seed), F.col("epochs"))
    bucket = F.floor(F.shiftright("place", 52) + ORDER_BUCKETS / 2).cast("int")
    placed = (join_by_size(facts.select("doc_id", "leaf", "tokens"), plan.where("rest >= 1"), "leaf", "inner", 300)
              .withColumn("place", place("doc_id")).withColumn("bucket", bucket))
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    filled = F.coalesce(F.sum("tokens").over(before("leaf").orderBy("bucket")), F.lit(0))
    last = (placed.groupBy("leaf", "bucket", "rest").agg(F.sum("tokens").alias("tokens"))
            .withColumn("filled", filled).where("filled < rest")
            .groupBy("leaf").agg(F.max_by(F.struct("bucket", "filled"), "bucket").alias("last"))
            .select("leaf", "last.*"))
    within = F.col("filled") + F.coalesce(
        F.sum("tokens").over(before("leaf", "bucket").orderBy("place", "doc_id")), F.lit(0))
    cuts = (join_by_size(placed, last, ["leaf", "bucket"], "inner", 300)
            .withColumn("within", within).where("within < rest")
            .groupBy("leaf").agg(F.max("place").alias("cut")))
    plan = stored(plan.join(cuts, "leaf", "left").select("leaf", "epochs", "cut"))

    own = F.struct(*[c for c in docs.columns if c not in ("_tokens", "_epoch")])
    rows = docs.select(own.alias("doc"), leaf.alias("leaf"), word_tokens(F.col("text")).alias("_tokens"))
    drawn = join_by_size(rows, plan, "leaf", "inner", 300)
    copies = F.col("epochs") + F.coalesce((place("doc.doc_id") <= F.col("cut")).cast("int"), F.lit(0))
    times = F.when((copies > 0) & (F.col("_tokens") > 0), F.sequence(F.lit(1), copies.cast("int")))
    return drawn.withColumn("_epoch", F.explode(times)).select("doc.*", "_tokens", "_epoch")
