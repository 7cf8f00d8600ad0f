"""Mix sources to target weights through a tree of budgets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.staging import read_table, staged

#: Rows of a leaf that one sorted bin holds on average.
BIN_ROWS = 20_000

#: Stand between the names of a leaf's path, and for a NULL among them.
BETWEEN, MISSING = "\x1f", "\x00"

#: Relative weights by path from the root; siblings without one count as 1.
Weights = Mapping[tuple, float]


def share_budget(capacities: Mapping[tuple, float], weights: Weights, budget: float) -> dict[tuple, float]:
    """Split ``budget`` over the leaves of a tree; ``capacities`` holds what each can give.

    At every node the budget is split by the children's weights. Where a child
    cannot use its share, its siblings take the rest by their weights, so a
    shortage moves up to the node's own siblings only when none of them has
    anything left. The sum is ``budget``, or all there is if that is less.
    """
    def held(path: tuple) -> float:
        return sum(c for leaf, c in capacities.items() if leaf[: len(path)] == path)

    budgets = {}

    def split(path: tuple, amount: float) -> None:
        if path in capacities:
            budgets[path] = amount
            return
        room = {child: held(child) for child in {leaf[: len(path) + 1] for leaf in capacities
                                                 if leaf[: len(path)] == path}}
        weight = {child: float(weights.get(child, 1.0)) for child in room}
        given = dict.fromkeys(room, 0.0)
        open_ = {child for child in room if weight[child] > 0}
        while open_:
            unit = amount / sum(weight[c] for c in open_)
            full = {c for c in open_ if room[c] <= unit * weight[c]}
            for child in full or open_:
                given[child] = room[child] if full else unit * weight[child]
            if not full:
                break
            amount -= sum(room[c] for c in full)
            open_ -= full
        for child, part in given.items():
            split(child, part)

    if capacities:
        split((), min(budget, held(())))
    return budgets


def mix_sources(docs: DataFrame, levels: list[Column], weights: Weights, budget: float | None = None,
                max_epochs: int = 4, seed: int = 0) -> DataFrame:
    """Choose how often each document is used so that the sources meet target weights.

    ``levels`` name the tree from its root to its leaves, such as domain, language
    and source. Each leaf gets its share of the token budget (all tokens by
    default), at most ``max_epochs`` times what it holds. It runs whole epochs
    and then the prefix of one more, whose documents stand in an order drawn from
    ``seed``, until the budget is met to within one document.

    Adds ``n_tokens`` (estimated as a quarter of the UTF-8 bytes, at least 1) and
    ``epochs``, the number of times the document is used, 0 included. Keeps every
    row and column; those names are replaced if they exist. NULL level values
    form a leaf of their own. Rows with equal id and text are drawn together.

    Only totals per leaf, and per bin of a leaf, leave the executors; texts are
    never shuffled.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    leaf = F.concat_ws(BETWEEN, *[F.coalesce(level.cast("string"), F.lit(MISSING)) for level in levels])
    tokens = F.greatest(F.lit(1), F.ceil(F.octet_length(text) / 4)).cast("long")
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"), text)
    rows = staged(docs.select(leaf.alias("leaf"), tokens.alias("tokens"), draw.alias("draw")), "draws")

    leaves = rows.groupBy("leaf").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows")).collect()
    paths = {tuple(None if name == MISSING else name for name in row["leaf"].split(BETWEEN)): row
             for row in leaves}
    budgets = share_budget({path: row["tokens"] * max_epochs for path, row in paths.items()}, weights,
                           sum(row["tokens"] for row in leaves) if budget is None else budget)
    plan = []
    for path, row in paths.items():
        whole = int(budgets[path] // row["tokens"])
        plan.append((row["leaf"], whole, float(budgets[path] - whole * row["tokens"]), -(-row["rows"] // BIN_ROWS)))
    plan = spark.createDataFrame(plan, "leaf string, whole int, part double, bins long")

    # Equal spans of the draw cut each leaf into bins; only the bin in which its
    # prefix ends has to be sorted.
    binned = rows.join(F.broadcast(plan), "leaf").withColumn(
        "bin", F.floor((F.col("draw") / 2.0**64 + 0.5) * F.col("bins")))
    before = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("bin"))
    last = (binned.groupBy("leaf", "bin", "part").agg(F.sum("tokens").alias("tokens"))
            .withColumn("end", before).where("end > part AND end - tokens <= part")
            .select("leaf", "bin", (F.col("end") - F.col("tokens")).alias("start")))
    end = F.col("start") + F.sum("tokens").over(Window.partitionBy("leaf").orderBy("draw"))
    cuts = (binned.join(last, ["leaf", "bin"]).withColumn("end", end).where("end > part")
            .groupBy("leaf").agg(F.min("draw").alias("cut")))

    uses = plan.join(cuts, "leaf", "left").select(F.col("leaf").alias("_leaf"), "whole", "cut")
    uses = F.broadcast(spark.createDataFrame(uses.collect(), uses.schema))  # one row per leaf
    kept = [c for c in docs.columns if c not in ("n_tokens", "epochs")]
    return (docs.withColumns({"_leaf": leaf, "_draw": draw, "_tokens": tokens}).join(uses, "_leaf")
            .select(*kept, F.col("_tokens").alias("n_tokens"),
                    (F.col("whole") + F.coalesce(F.col("_draw") < F.col("cut"), F.lit(False)).cast("int"))
                    .alias("epochs")))


def repeat_by_epochs(mixed: DataFrame) -> DataFrame:
    """Each row of :func:`mix_sources` as often as it is used; unused ones go."""
    return (mixed.where("epochs > 0").withColumn("_use", F.explode(F.sequence(F.lit(1), "epochs")))
            .drop("_use", "epochs", "n_tokens"))


#: Documents from this many bytes on form the domain of long texts.
LONG_TEXT = 4096

DOCUMENT_WEIGHTS: Weights = {
    ("long",): 0.5, ("short",): 0.5,
    **{(domain, "en"): 3.0 for domain in ("long", "short")},
}


def document_levels() -> list[Column]:
    """The tree over documents: long or short texts, then language, then source."""
    domain = F.when(F.octet_length("text") >= LONG_TEXT, "long").otherwise("short")
    return [domain, F.col("lang"), F.col("source")]


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that long and short texts weigh the same,
    English three times as much as any other language, and all sources alike."""
    docs = read_table(spark, tables_dir, "documents")
    mixed = mix_sources(docs, document_levels(), DOCUMENT_WEIGHTS)
    return mixed.select("doc_id", document_levels()[0].alias("domain"), "lang", "source", "n_tokens", "epochs")
