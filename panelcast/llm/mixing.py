"""Mix sources to target weights by entropy balancing, with DataFrame functions only.

Each source gets a share of the mix in words.  Among all document rates between
0 and ``max_copies`` that meet a source's target, the one closest in entropy to
the corpus as it is tilts exponentially with document size.  Its dual has one
multiplier per source and is convex; Newton steps solve it over the counts of
documents per size, kept inside a bracket that halves when a step would leave
it.  Rates are then rounded into whole copies, large documents first, each
passing its rounding error on to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.storage import free_name, stored

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
BUCKET_ROWS = 1000
#: The source table goes to every task while its names and numbers take no more than this.
BROADCAST_BYTES = 16 << 20
TOLERANCE = 1e-6

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text: runs without space and \\t to \\r; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE, max_copies: int = MAX_COPIES) -> DataFrame:
    """(source_key, source_size, target) per source of ``sizes`` (source_key, source, size).

    Sources in code point order, null last, take the weights in turn.  No target
    exceeds ``max_copies`` times its source; what is over goes to the others by
    weight, until none is above.
    """
    sources = sizes.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    turn = F.pmod(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(weights)))
    sources = stored(
        sources.select("source_key", "source_size", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1).alias("weight")), "sources"
    )
    limit = F.col("source_size") * float(max_copies)
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * total_share
    level, full = 0.0, -1
    while True:
        at_limit = F.col("weight") * level > limit if full >= 0 else F.lit(False)
        left = sources.agg(
            F.sum(F.when(at_limit, limit).otherwise(0.0)), F.sum(F.when(at_limit, 0.0).otherwise(F.col("weight"))), F.count_if(at_limit)
        ).first()
        if left[2] == full or not left[1]:
            break
        level, full = (total - left[0]) / left[1], left[2]
    return sources.select("source_key", "source_size", F.least(F.col("weight") * level, limit).alias("target"))


def solve_rates(sizes: DataFrame, targets: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """(source_key, tilt): the multiplier per source that meets its target.

    A document of n words has the rate max_copies / (1 + (max_copies - 1) *
    exp(-tilt * n / mean)), which is 1 at tilt 0.
    """
    counts = stored(
        sizes.where("size > 0").groupBy("source_key", "size").agg(F.count(F.lit(1)).alias("n"))
        .join(targets.where("source_size > 0"), "source_key")
        .withColumn("mean", F.sum(F.col("size") * F.col("n")).over(Window.partitionBy("source_key")) / F.sum("n").over(Window.partitionBy("source_key"))),
        "size-counts",
    )
    dual = stored(
        counts.select("source_key").distinct().select("source_key", *[F.lit(x).alias(c) for c, x in (("tilt", 0.0), ("low", -1e6), ("high", 1e6))]), "dual"
    )
    while True:
        rate = document_rate(F.col("size"), F.col("mean"), F.col("tilt"), max_copies)
        words = F.col("n") * F.col("size")
        sums = counts.join(dual, "source_key").groupBy("source_key").agg(
            F.first("tilt").alias("tilt"), F.first("low").alias("low"), F.first("high").alias("high"), F.first("target").alias("target"),
            F.first("source_size").alias("source_size"), F.sum(words * rate).alias("taken"),
            F.sum(words * F.col("size") / F.col("mean") * rate * (1 - rate / max_copies)).alias("slope"),
        )
        over = F.col("taken") - F.col("target")
        bracket = sums.withColumns({
            "gap": F.abs(over) / F.col("source_size"),
            "low": F.when(over < 0, F.col("tilt")).otherwise(F.col("low")), "high": F.when(over > 0, F.col("tilt")).otherwise(F.col("high")),
        })
        step = F.col("tilt") - F.when(F.col("slope") > 0, over / F.col("slope"))
        inside = (step > F.col("low")) & (step < F.col("high"))
        wide = F.col("high") - F.col("low") > 1e5
        halved = F.when(wide, F.when(over < 0, F.greatest(F.lit(1.0), F.col("tilt") * 4)).otherwise(F.least(F.lit(-1.0), F.col("tilt") * 4)))
        halved = F.greatest(F.least(F.coalesce(halved, (F.col("low") + F.col("high")) / 2), F.lit(1e6)), F.lit(-1e6))
        done = (F.col("gap") <= TOLERANCE) | (F.abs(F.col("tilt")) >= 1e6)
        dual = stored(
            bracket.select(
                "source_key", F.when(done, F.col("tilt")).when(inside & (F.abs(step - F.col("tilt")) < 8 * (1 + F.abs(F.col("tilt")))), step).otherwise(halved).alias("tilt"),
                "low", "high", done.alias("done"),
            ), "dual",
        )
        if not dual.where("NOT done").limit(1).count():
            return dual.select("source_key", "tilt")
        dual = dual.drop("done")


def document_rate(size: Column, mean: Column, tilt: Column, max_copies: int) -> Column:
    return max_copies / (1 + (max_copies - 1) * F.exp(F.least(-tilt * size / mean, F.lit(700.0))))


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE, max_copies: int = MAX_COPIES,
) -> DataFrame:
    """(id, text_hash, size, source_size, target, rate, copies, taken) per row of ``docs``.

    ``copies`` is how often the mix takes the document, ``taken`` the words that
    makes.  The result depends on the rows alone, so reruns agree.  Null texts
    have no words; documents without words get one copy.  Null sources form a
    source of their own.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    sizes = stored(
        docs.select(
            F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), key.alias("source_key"),
            F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size"),
        ), "document-sizes",
    )
    targets = stored(source_targets(sizes, weights, total_share, max_copies), "targets")
    tilts = solve_rates(sizes, targets, max_copies)
    about = sizes.groupBy("source_key").agg(F.count(F.lit(1)).alias("rows"), F.avg(F.when(F.col("size") > 0, F.col("size"))).alias("mean"))
    sources = targets.join(about, "source_key").join(tilts, "source_key", "left")
    if (targets.agg(F.sum(F.octet_length("source_key") + 64)).first()[0] or 0) <= BROADCAST_BYTES:
        # One source may hold a third of all documents, which a shuffle would send to one task.
        sources = F.broadcast(sources)
    rated = sizes.join(sources, "source_key").withColumn(
        "rate", F.when(F.col("size") > 0, document_rate(F.col("size"), F.col("mean"), F.col("tilt"), max_copies)).otherwise(1.0)
    )
    # Buckets of about BUCKET_ROWS documents: a large source is rounded in many tasks.
    bucket = F.pmod(F.xxhash64("id", "text_hash"), F.ceil(F.col("rows") / BUCKET_ROWS))
    row = F.struct((-F.col("size")).alias("order"), "id", "text_hash", "rate")
    grouped = rated.groupBy("source_key", bucket.alias("bucket"), "source_size", "target").agg(F.sort_array(F.collect_list(row)).alias("rows"))

    def carry_on(state: Column, row: Column) -> Column:
        size = -row["order"]
        wanted = row["rate"] * size + state["carry"]
        copies = F.when(size > 0, F.greatest(F.lit(0.0), F.least(F.lit(float(max_copies)), F.round(wanted / size)))).otherwise(1.0)
        return F.struct((wanted - copies * size).alias("carry"), F.concat(state["copies"], F.array(copies.cast("int"))).alias("copies"))

    start = F.struct(F.lit(0.0).alias("carry"), F.array().cast("array<int>").alias("copies"))
    rounded = grouped.withColumn("copies", F.aggregate("rows", start, carry_on, lambda s: s["copies"]))
    size = -F.col("item.rows.order")
    return rounded.select("source_size", "target", F.explode(F.arrays_zip("rows", "copies")).alias("item")).select(
        F.col("item.rows.id").alias(id_col), F.col("item.rows.text_hash").alias("text_hash"), size.alias("size"), "source_size", "target",
        F.col("item.rows.rate").alias("rate"), F.col("item.copies").alias("copies"), (size * F.col("item.copies")).alias("taken"),
    )


def write_out_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with each row as often as the mix takes it, numbered from 1 in ``copy``."""
    names = [free_name(docs, c) for c in ("_mix_id", "_mix_hash", "_mix_copies", "_own_hash")]
    mix_id, mix_hash, copies, own_hash = names
    mix = mix_sources(docs, id_col, text_col, source_col).dropDuplicates([id_col, "text_hash"]).where("copies > 0").select(
        F.col(id_col).alias(mix_id), F.col("text_hash").alias(mix_hash), F.col("copies").alias(copies)
    )
    same = F.col(id_col).eqNullSafe(F.col(mix_id)) & (F.col(own_hash) == F.col(mix_hash))
    joined = docs.withColumn(own_hash, F.xxhash64(text_col)).join(mix, same)
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns], F.explode(F.sequence(F.lit(1), F.col(copies))).alias(free_name(docs, "copy")))
