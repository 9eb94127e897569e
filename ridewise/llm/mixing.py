"""Sample documents so that sources, languages and topics reach target weights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewise.llm.common import stored

# Signs of what a text is about, in the order in which they are tried.
TOPIC_SIGNS = {
    "legal": r"(?i)copyright|licen[cs]e|rights reserved",
    "records": r" \| ",
    "contact": r"@[A-Za-z0-9-]+\.|https?://|www\.",
}
MARGINS = ("source", "lang", "topic")


def topic_of(text: Column) -> Column:
    """A coarse topic by the first sign found; ``prose`` without one."""
    topic = F.lit("prose")
    for name, sign in reversed(TOPIC_SIGNS.items()):
        topic = F.when(text.rlike(sign), name).otherwise(topic)
    return topic


def tempered_shares(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Target shares ``(value, share)``: the actual ones to a power, summing to one.

    A power below one lifts the small values of the margin at the cost of the large.
    """
    sums = cells.groupBy(F.col(margin).alias("value")).agg(F.pow(F.sum("tokens"), power).alias("part"))
    whole = sums.agg(F.sum("part")).first()[0]
    return sums.select("value", (F.col("part") / F.lit(whole)).alias("share"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], rounds: int = 12) -> DataFrame:
    """Scale token weights until each margin has its target shares.

    ``cells`` has a column per margin and ``tokens``, one row per combination;
    ``targets`` maps a margin to a table ``(value, share)``.  Each round scales the
    weights to every margin in turn (iterative proportional fitting).  Values
    without a target keep no weight; targets without tokens are shared out among
    the others.  Returns ``cells`` with ``weight``, the cell's target share.
    """
    fitted = cells.where("tokens > 0").withColumn("weight", F.col("tokens").cast("double"))
    for margin, shares in targets.items():
        target = shares.select(F.col("value").alias("_value"), F.col("share").alias(f"_{margin}_share"))
        fitted = fitted.join(target, F.col(margin).eqNullSafe(F.col("_value"))).drop("_value")
    for i in range(rounds):
        for margin in targets:
            total = F.sum("weight").over(Window.partitionBy(margin))
            fitted = fitted.withColumn("weight", F.col("weight") * F.col(f"_{margin}_share") / total)
        if i % 4 == 3:  # cut the plan
            fitted = stored(fitted, "raked")
    whole = fitted.agg(F.sum("weight")).first()[0]
    return fitted.select(*cells.columns, (F.col("weight") / F.lit(whole)).alias("weight"))


def expected_copies(
    rows: DataFrame,
    margins: Sequence[str] = MARGINS,
    power: float = 0.9,
    targets: Mapping[str, DataFrame] | None = None,
    budget: int | None = None,
) -> DataFrame:
    """How often to take a document on average, per combination of the margins.

    ``rows`` has the margins and ``tokens``.  ``budget`` tokens, by default as many
    as there are, are shared out by weight.  A combination with more than its share
    is thinned out, one with less is repeated, so none depends on how scarce another is.
    """
    cells = stored(rows.groupBy(*margins).agg(F.sum("tokens").alias("tokens")), "mixing-cells")
    raked = stored(rake(cells, targets or {m: tempered_shares(cells, m, power) for m in margins}), "mixing-weights")
    if budget is None:
        budget = cells.agg(F.sum("tokens")).first()[0] or 0
    return raked.select(*margins, "weight", (F.col("weight") * F.lit(float(budget)) / F.col("tokens")).alias("copies"))


def mix_documents(
    docs: DataFrame,
    power: float = 0.9,
    targets: Mapping[str, DataFrame] | None = None,
    budget: int | None = None,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    lang_col: str = "lang",
) -> DataFrame:
    """``docs`` with ``mix_topic``, ``mix_tokens``, ``mix_weight``, ``mix_probability``, ``mix_copies``, ``mixed``.

    ``mix_copies`` says how often the mix of ``budget`` tokens has the document, and
    ``mixed`` whether it has it at all.  Documents of scarce combinations come more
    than once.  The fraction of a copy is drawn by a hash of the id and ``seed``, so a
    repeated run draws the same ones.  Tokens are counted as words between spaces.
    Null sources and languages are values of their own; a null text has no words and is
    never drawn.  Without ``targets``, actual shares to ``power`` are the targets.
    """
    text = F.col(text_col)
    signs = {
        "mix_source": F.col(source_col),
        "mix_lang": F.col(lang_col),
        "mix_topic": topic_of(F.coalesce(text, F.lit(""))),
        "mix_tokens": F.when(F.length(text) > 0, F.size(F.split(text, " "))).otherwise(0),
    }
    marked = docs.withColumns(signs)
    light = marked.select(
        F.col("mix_source").alias("source"), F.col("mix_lang").alias("lang"), F.col("mix_topic").alias("topic"), F.col("mix_tokens").alias("tokens")
    )
    expected = stored(expected_copies(light, MARGINS, power, targets, budget), "mixing-copies").select(
        F.col("source").alias("_s"), F.col("lang").alias("_l"), F.col("topic").alias("_t"), F.col("weight").alias("_weight"), F.col("copies").alias("_copies")
    )
    match = (
        F.col("mix_source").eqNullSafe(F.col("_s")) & F.col("mix_lang").eqNullSafe(F.col("_l")) & (F.col("mix_topic") == F.col("_t"))
    )
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    copies = F.when(F.col("mix_tokens") > 0, F.coalesce("_copies", F.lit(0.0))).otherwise(F.lit(0.0))
    taken = (F.floor(copies) + (draw < copies - F.floor(copies)).cast("int")).cast("int")
    return marked.join(expected, match, "left").select(
        *docs.columns,
        "mix_topic",
        "mix_tokens",
        F.col("_weight").alias("mix_weight"),
        F.least(copies, F.lit(1.0)).alias("mix_probability"),
        taken.alias("mix_copies"),
        (taken > 0).alias("mixed"),
    )


def draw_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as ``mix_documents`` says."""
    drawn = mix_documents(docs, **options).where("mixed")
    return drawn.select(*docs.columns, F.explode(F.sequence(F.lit(1), "mix_copies")).alias("_copy")).drop("_copy")
