"""Quality rules whose cutoffs limit how many good documents they reject.

Each rule rejects documents whose measure reaches a cutoff.  Cutoffs are chosen
per stratum from labelled documents: the strictest for which an exact binomial
test shows that all rules together reject no more than a given share of good
documents.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.session import shared_dir

WORD_BREAK = r"[\x20\x09-\x0D]+"
A_WORD = r"[^\x20\x09-\x0D]"

#: Measures that rules cut off, and the step between a measure's possible cutoffs.
RULES = {
    "symbol_share": 0.01,
    "capital_share": 0.02,
    "duplicate_line_share": 0.02,
    "repeated_word_share": 0.02,
    "mean_word_chars": 0.25,
}
STEPS = 100  # possible cutoffs of a rule


def text_measures(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """What the rules judge, for every text.

    Returns one row per document row: its id, the columns in ``keep``, the
    counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``, and the measures in ``RULES``.  Words are separated by
    ASCII white space.  A null text has no words; shares of nothing are 0.

    Repeated three-word windows are found by sorting the hashes of one text's
    windows, so texts are never shuffled.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = documents.select(F.col(id_col), *keep, text.alias("body")).withColumn("words", F.filter(F.split("body", WORD_BREAK), lambda w: w != ""))
    window = F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.struct(F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at")),
    )
    lines = F.filter(F.split("body", "\n"), lambda line: line.rlike(A_WORD))
    split = words.withColumns({"windows": F.when(F.size("words") >= 3, F.sort_array(window)), "lines": lines})

    def repeated(x: Column, k: Column) -> Column:
        return (F.get("windows", k - 1)["hash"] == x["hash"]) | (F.get("windows", k + 1)["hash"] == x["hash"])

    covered = F.aggregate(
        F.array_sort(F.transform(F.filter("windows", repeated), lambda x: x["at"])),
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words")),
        lambda s, at: F.struct(at.alias("last"), (s["words"] + F.least(F.lit(3), at - s["last"])).alias("words")),
        lambda s: s["words"],
    )
    counted = split.select(
        id_col,
        *keep,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        F.regexp_count("body", F.lit("[A-Z]")).alias("n_capitals"),
    )

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    return counted.withColumns(
        {
            "symbol_share": share("n_symbols", "word_chars"),
            "capital_share": share("n_capitals", "word_chars"),
            "duplicate_line_share": share("n_dup_lines", "n_lines"),
            "repeated_word_share": share("n_repeat_words", "n_words"),
            "mean_word_chars": share("word_chars", "n_words"),
        }
    ).drop("n_lines", "n_capitals")


def log_factorial(n: Column) -> Column:
    """ln(n!), from Stirling's series beyond the exact factorials."""
    x = n.cast("double")
    series = x * F.log(x) - x + 0.5 * F.log(2 * math.pi * x) + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(hits: Column, trials: Column, rate: float) -> Column:
    """The chance of at most ``hits`` in ``trials`` if each hits with ``rate``; 1 where hits exceed their mean.

    Below the mean the terms shrink from the last one down, so the sum stops
    where they no longer matter, a dozen standard deviations away.
    """
    last = log_factorial(trials) - log_factorial(hits) - log_factorial(trials - hits) + hits * math.log(rate) + (trials - hits) * math.log1p(-rate)
    reach = F.least(hits, F.ceil(12 * F.sqrt(trials * rate)) + 60)
    sums = F.aggregate(
        F.sequence(F.lit(0).cast("long"), reach.cast("long")),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda s, j: F.struct(
            (s["term"] * (hits - j) / (trials - hits + j + 1) * ((1 - rate) / rate)).alias("term"),
            (s["sum"] + s["term"]).alias("sum"),
        ),
        lambda s: s["sum"],
    )
    return F.when(hits < trials * rate, F.exp(last) * sums).otherwise(F.lit(1.0))


def ladder_of(counts: dict[tuple[str, int], tuple[int, int]], rules: Iterable[str]) -> tuple[list[tuple[str, int]], int]:
    """The order in which to tighten rules: each rung lowers one rule's cutoff to a step.

    ``counts`` has the good and bad documents at each rule's steps.  The next
    rung is always the one that rejects the most further bad documents for each
    further good one; of equals, the one that rejects fewer good documents, then
    the lowest cutoff.  Also returns how many rungs reject bad documents; they come
    first.
    """
    at, ladder, useful = dict.fromkeys(rules, STEPS + 1), [], 0
    while any(at.values()):
        moves = []
        for rule, start in at.items():
            good = bad = 0
            for step in range(start - 1, -1, -1):
                g, b = counts.get((rule, step), (0, 0))
                good, bad = good + g, bad + b
                moves.append((-bad / (good + 1), good, step, rule))
        gain, _, step, rule = min(moves)
        at[rule] = step
        ladder.append((rule, step))
        useful += gain < 0
    return ladder, useful


def controlled_cutoffs(
    labelled: DataFrame,
    stratum_col: str,
    good_col: str,
    max_rejected: float = 0.05,
    risk: float = 0.05,
    rules: dict[str, float] = RULES,
    ordering: Column | None = None,
) -> DataFrame:
    """The strictest useful cutoffs that are together proven safe in each stratum.

    ``labelled`` has the measures named in ``rules``, a stratum (null is one of
    its own) and 1 for good documents, 0 for bad ones.  Returns ``stratum``,
    ``rule`` and ``cutoff``; a rule that rejects nothing in a stratum has no row
    there.

    With probability ``1 - risk`` at least, no stratum loses more than
    ``max_rejected`` of its good documents to all rules together.  The documents
    where ``ordering`` is true, by default a random half, decide for all strata
    in which order the rules are tightened.  The others test each stratum's loss
    along that order, from the most lenient cutoffs on, up to the first that
    fails.  As the order does not depend on them, only the number of strata
    divides the risk (Bonferroni).  Where tightening rejects no more bad documents,
    it goes on only as far as it costs no good one.
    """
    shared_dir(labelled.sparkSession)
    steps = {r: F.least(F.floor(F.col(r) / w), F.lit(STEPS)).cast("int") for r, w in rules.items()}
    ordering = F.rand(1) < 0.5 if ordering is None else ordering
    stepped = labelled.select(
        F.col(stratum_col).alias("stratum"), F.col(good_col).alias("good"), ordering.alias("ordering"), F.create_map(*(x for r, s in steps.items() for x in (F.lit(r), s))).alias("steps")
    ).checkpoint()
    found = stepped.where("ordering").select("good", F.explode("steps").alias("rule", "step")).groupBy("rule", "step")
    counts = found.agg(F.count_if(F.col("good") == 1).alias("good"), F.count_if(F.col("good") == 0).alias("bad")).collect()
    ladder, useful = ladder_of({(r["rule"], r["step"]): (r["good"], r["bad"]) for r in counts}, rules)

    # The first rung that rejects a document, by each rule's step; a rung rejects all that earlier ones do.
    first = {r: [next(k for k, (rule, low) in enumerate(ladder) if rule == r and low <= step) for step in range(STEPS + 1)] for r in rules}
    rung = F.array_min(F.array(*(F.get(F.lit(first[r]), F.col("steps")[r]) for r in rules)))
    tested = stepped.where(~F.col("ordering") & (F.col("good") == 1)).groupBy("stratum", rung.alias("rung")).agg(F.count("*").alias("n"))
    whole = Window.partitionBy("stratum")
    reached = tested.select("stratum", "rung", F.sum("n").over(whole).alias("trials"), F.sum("n").over(whole.orderBy("rung")).alias("rejected"))
    # Rungs up to the next one that rejects a good document reject as many as this one.
    lenient = reached.groupBy("stratum").agg(F.lit(-1).alias("rung"), F.max("trials").alias("trials"), F.lit(0).alias("rejected"))
    level = risk / max(1, stepped.where("good = 1").select("stratum").distinct().count())
    safe = binomial_tail(F.col("rejected"), F.col("trials"), max_rejected) <= level
    following = F.lead("rung", 1, len(ladder)).over(whole.orderBy("rung"))
    last = reached.unionByName(lenient).withColumns({"safe": safe, "last": following - 1}).where(F.col("safe") & (F.col("rung") < useful)).groupBy("stratum").agg(F.max("last").alias("last"))
    rungs = labelled.sparkSession.createDataFrame([(k, r, s * rules[r]) for k, (r, s) in enumerate(ladder)], "rung int, rule string, cutoff double")
    return last.join(F.broadcast(rungs), F.col("rung") <= F.col("last")).groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))


def apply_cutoffs(measured: DataFrame, cutoffs: DataFrame, stratum_col: str, rules: dict[str, float] = RULES) -> DataFrame:
    """Add ``rejected_by``, the rules whose cutoff a document reaches; none in strata without cutoffs.

    The cutoffs are sent to every task if there are at most 100,000 strata, and
    joined by shuffle beyond that.
    """
    by_stratum = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    if by_stratum.count() <= 100_000:
        by_stratum = F.broadcast(by_stratum)
    joined = measured.join(by_stratum, measured[stratum_col].eqNullSafe(by_stratum["stratum"]), "left")
    broken = F.filter(F.array(*(F.when(F.floor(F.col(r) / w) * w >= F.col("cutoffs")[r], F.lit(r)) for r, w in rules.items())), F.isnotnull)
    return joined.withColumn("rejected_by", broken).drop("stratum", "cutoffs")
